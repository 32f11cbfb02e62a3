"""The as-of lookup join agrees with a brute-force scan on small, awkward rows."""

import datetime as dt

from ledgerline.operators.joins import asof_lookup_join

UTC = dt.timezone.utc


def _ts(h, m=0, s=0, us=0, day=1):
    return dt.datetime(2024, 6, day, h, m, s, us, tzinfo=UTC)


def _brute(facts, observations):
    """Latest observation of the key at or before the fact time; the highest value on a tied instant."""
    out = {}
    for fid, key, t in facts:
        best = None
        for k, ot, v in observations:
            if key is None or t is None or k != key or v is None or ot > t:
                continue
            if best is None or (ot, v) > best:
                best = (ot, v)
        out[fid] = best
    return out


def test_asof_lookup_matches_brute_force(spark):
    observations = [
        ("a", _ts(0, 10), 0.1),
        ("a", _ts(0, 10), 0.3),            # same instant twice: the higher value applies
        ("a", _ts(0, 50), None),           # a missing value never applies
        ("a", _ts(3, 0, 0), 0.6),          # exactly on a bucket edge
        ("a", _ts(3, 30, 0, 500), 0.7),    # sub-second instant
        ("b", _ts(1, 59, 59), 0.2),
        ("b", _ts(5, 0), 0.9),
        ("c", _ts(12, 0, day=2), 0.4),     # only after every fact
    ]
    facts = [
        (1, "a", _ts(0, 5)),       # before the first observation of its key
        (2, "a", _ts(0, 10)),      # at the observation instant
        (3, "a", _ts(0, 55)),      # after a missing value: the earlier one holds
        (4, "a", _ts(2, 59, 59)),  # two buckets later, nothing newer
        (5, "a", _ts(3, 0, 0)),    # on the bucket edge
        (6, "a", _ts(3, 30, 0)),   # just before the sub-second observation
        (7, "a", _ts(3, 30, 1)),
        (8, "a", _ts(3, 30, 1)),   # same probe twice
        (9, "b", _ts(2, 0)),       # observation in the previous bucket
        (10, "b", _ts(23, 0)),     # many buckets after the last observation
        (11, "c", _ts(1, 0)),
        (12, "z", _ts(1, 0)),      # key never observed
        (13, None, _ts(1, 0)),     # no key
        (14, "a", None),           # no time
    ]
    fact_df = spark.createDataFrame(facts, "id long, key string, t timestamp")
    obs_df = spark.createDataFrame(observations, "key string, observed_at timestamp, score double")
    got = asof_lookup_join(fact_df, obs_df, "key", "t", "observed_at", "score", "seen_at", "value")
    result = {r["id"]: r for r in got.collect()}

    assert sorted(result) == [f[0] for f in facts]
    for fid, expected in _brute(facts, observations).items():
        row = result[fid]
        if expected is None:
            assert row["seen_at"] is None and row["value"] is None, fid
        else:
            assert (row["seen_at"].astimezone(UTC), row["value"]) == expected, fid


def test_asof_lookup_keeps_every_fact_row(spark):
    facts = [(i, "k", _ts(i % 24, i % 60)) for i in range(200)]
    observations = [("k", _ts(h, 30), h / 100) for h in range(0, 24, 3)]
    fact_df = spark.createDataFrame(facts, "id long, key string, t timestamp")
    obs_df = spark.createDataFrame(observations, "key string, observed_at timestamp, score double")
    got = asof_lookup_join(fact_df, obs_df, "key", "t", "observed_at", "score", "seen_at", "value", bucket="2 hours")
    result = {r["id"]: (r["seen_at"], r["value"]) for r in got.collect()}
    assert len(result) == 200 and got.count() == 200
    for fid, expected in _brute(facts, observations).items():
        seen, value = result[fid]
        assert (None if expected is None else expected) == (None if seen is None else (seen.astimezone(UTC), value))
