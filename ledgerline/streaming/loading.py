"""Landed files loaded into typed tables as they arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import cards
from ledgerline.plans.landed import DATASETS, Dataset, split_load
from ledgerline.session import use_utc
from ledgerline.streaming.io import ARRIVAL_LINE_SCHEMA, Pace, await_done, read_batch_versions, read_landed_lines, start_batch_step, write_batch

# Card lines of the live feed name their cardholder and event time.
FEEDS = {
    "clickstream": DATASETS["clickstream"],
    "retail_sales": replace(DATASETS["retail_sales"], lines="retail_feed_lines"),
    "card_transactions": replace(DATASETS["card_transactions"], lines="card_feed_lines", parse=cards.flag_card_feed_lines),
}


def run_load(spark: SparkSession, dataset: str, landing: str, output: str, checkpoint: str, pace: Pace = Pace()) -> None:
    """Load the files of one of :data:`FEEDS` into ``<dataset>``, ``<dataset>_rejected`` and ``<dataset>_counts``.

    Each table has a folder per micro-batch.  After a stop between the tables, the
    batch is repeated and replaces its own folders, so no row is lost or repeated.  A
    bad number in a full-width card line fails the query before anything of its
    file is written; the files before it are loaded.
    """
    use_utc(spark)
    lines = read_landed_lines(spark, landing, ARRIVAL_LINE_SCHEMA, pace.files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        split_load(batch, FEEDS[dataset], lambda rows, kind: write_batch(rows, f"{output}/{dataset}{kind}", batch_id))

    def load(batch: DataFrame, batch_id: int) -> None:
        try:
            write(batch, batch_id)
        except Exception:
            if (sound := _before_bad_file(batch, FEEDS[dataset])) is not None:
                write(sound, batch_id)
            raise

    await_done(start_batch_step(lines, checkpoint, load, "append", pace))


def _before_bad_file(batch: DataFrame, feed: Dataset) -> DataFrame | None:
    """Lines of the files that landed before the first one that cannot be parsed, found by halving."""
    files = batch.select("landed_at", "file").distinct().orderBy("landed_at", "file").collect()
    place = F.struct("landed_at", "file")

    def first(n: int) -> DataFrame:
        return batch.where(place <= F.struct(F.lit(files[n - 1].landed_at), F.lit(files[n - 1].file)))

    sound, bad = 0, len(files)
    while bad - sound > 1:
        n = (sound + bad) // 2
        try:
            feed.parse(first(n)).write.format("noop").mode("overwrite").save()
            sound = n
        except Exception:
            bad = n
    return first(sound) if sound else None


def read_loaded(spark: SparkSession, output: str, dataset: str, kind: str = "") -> DataFrame:
    """Typed rows of a dataset; with ``kind`` ``_rejected`` its rejected lines, with ``_counts`` its lines per file."""
    return read_batch_versions(spark, f"{output}/{dataset}{kind}").drop("batch_id")


def read_load_counts(spark: SparkSession, output: str, dataset: str) -> DataFrame:
    """Lines of each file, and how many were skipped, loaded and rejected."""
    return read_loaded(spark, output, dataset, "_counts").select(
        F.lit(dataset).alias("dataset"), "file", "lines", "skipped", "loaded", "rejected"
    )
