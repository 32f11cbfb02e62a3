"""Window lists, estimates and the two-destination job over made-up rows with expected results worked out by hand."""

from collections import defaultdict

import pytest

from ledgerline.operators.windows import sliding_window_lists
from ledgerline.plans import cards, clicks
from ledgerline.session import fresh_path, use_utc


def _click(clock, kind, product="p", price="5", user="u"):
    return f"2025-03-01 {clock},{kind},{product},1,toys,b,{price},{user},s"


# Made-up events: one cart that is left, one that is bought, and a broken price.
CLICKS = [
    _click("10:00:01", "cart", "q", "2.5"),
    _click("10:00:00", "view"),
    _click("10:29:59", "cart"),
    _click("10:30:00", "view"),
    _click("10:05:00", "cart", user="v"),
    _click("10:06:00", "purchase", user="v"),
    _click("10:07:00", "cart", price="five", user="w"),
]


@pytest.fixture(scope="module")
def made_up(spark):
    use_utc(spark)
    root = fresh_path(spark, "made-up")
    lines = [("a.csv", i + 1, line) for i, line in enumerate(CLICKS)]
    spark.createDataFrame(lines, "file string, line_no bigint, line string").write.parquet(f"{root}/click_lines.parquet")
    # Amounts 1 to 101 of one cardholder: ids that agree modulo 100 share a cardholder.
    payments = [("c.csv", i, f"{100 * i},{i},10,Food,0,0,0.5,0,40,0") for i in range(1, 102)]
    spark.createDataFrame(payments, "file string, line_no bigint, line string").write.parquet(f"{root}/card_lines.parquet")
    return root


def test_user_window_events_are_listed_in_time_order(spark, made_up):
    found = {
        (r.user_id, r.window_start.strftime("%H:%M")): (r.event_count, [(e.event_type, e.product_id, e.price) for e in r.events])
        for r in clicks.user_window_events(spark, made_up).collect()
    }
    assert {n: found[k] for n, k in enumerate(sorted(found))} == {
        0: (3, [("view", "p", 5.0), ("cart", "q", 2.5), ("cart", "p", 5.0)]),
        1: (1, [("view", "p", 5.0)]),
        2: (2, [("cart", "p", 5.0), ("purchase", "p", 5.0)]),
    }


def test_few_distinct_users_are_estimated_exactly(spark, made_up):
    found = clicks.approx_distinct_users_per_window(spark, made_up).orderBy("window_start").collect()
    assert [(r.events, r.users_approx) for r in found] == [(5, 2), (1, 1)]


def test_quantiles_lie_near_the_exact_ones(spark, made_up):
    (row,) = cards.approx_amount_quantiles_per_cardholder(spark, made_up).collect()
    numbers = [v for v in row if isinstance(v, float)]
    assert numbers == [pytest.approx(51, abs=1.5), pytest.approx(96, abs=1.5)]


def test_both_destinations_receive_the_same_carts(spark, made_up):
    places = [fresh_path(spark, "carts") for _ in range(2)]
    clicks.write_abandoned_carts(clicks.abandoned_carts(spark, made_up), places)
    for place in places:
        (cart,) = spark.read.json(place).collect()
        assert (cart.user_id, cart.total_abandoned_value, cart.abandoned_products) == ("u", 7.5, ["p", "q"])
        assert cart.session_events_sequence == ["view", "cart", "cart"]


@pytest.mark.parametrize("slots_per_chunk", [1, 3, 48])
def test_window_lists_match_a_scan_of_all_windows(spark, slots_per_chunk):
    use_utc(spark)
    # Seconds with gaps, equal times, a slot edge and times before 1970; one row has no time.
    rows = [("k", s, i) for i, s in enumerate([0, 0, 9, 10, 35, 36, 200, 219, 220, -1, -45, None])] + [(None, 5, 99)]
    df = spark.createDataFrame(rows, "key string, s bigint, n int").selectExpr("key", "timestamp_seconds(s) AS ts", "n")
    expected = defaultdict(list)
    for key, s, n in sorted((r for r in rows if r[1] is not None), key=lambda r: (r[1], r[2])):
        for start in range(s // 10 * 10 - 30, s // 10 * 10 + 1, 10):
            expected[key, start].append(n)
    lists = sliding_window_lists(df, ["key"], "ts", 40, 10, ["ts", "n"], "items", slots_per_chunk)
    found = lists.selectExpr("key", "unix_seconds(window_start) AS start", "items.n AS n").collect()
    assert len(found) == len(expected)
    assert {(r.key, r.start): r.n for r in found} == expected
