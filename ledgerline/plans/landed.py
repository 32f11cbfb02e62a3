"""All landed CSV files at once: load them into typed tables, and profile their columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import parse_double, parse_long
from ledgerline.functions.text import csv_fields, decode_field, strip_ws
from ledgerline.operators.joins import join_lookup
from ledgerline.plans import cards, clicks, retail, staff
from ledgerline.session import fresh_path, scratch_root, use_utc
from ledgerline.sources.lines import read_fact_lines


@dataclass(frozen=True)
class Dataset:
    """How one kind of landed file is loaded.

    ``parse`` gives every data line with its typed fields and a ``reject_reason``,
    which is NULL for a valid line.  ``columns`` are those of the typed table, and
    ``table`` reduces the valid rows where one row per line is not wanted.
    """

    lines: str
    parse: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]
    table: Callable[[DataFrame], DataFrame] = lambda rows: rows


def _full_width_sales(lines: DataFrame) -> DataFrame:
    """Retail lines, where too few fields are the only reason to reject one."""
    reason = F.when(F.col("n_fields") < retail.MIN_FIELDS, F.lit("short"))
    return retail.parse_retail_lines(lines).withColumn("reject_reason", reason)


RETAIL_COLUMNS = ("file", "line_no", *retail.FIELDS)
# A bad number in a card transaction fails the load, so they come first.  The short list of risks is checked before them.
DATASETS = {
    "card_transactions": Dataset("card_lines", cards.flag_card_lines, cards.TRANSACTION_COLUMNS),
    "merchant_risk": Dataset("risk_lines", cards.flag_risk_lines, cards.RISK_COLUMNS, cards.merchant_risk_lookup),
    "employees": Dataset("staff_lines", staff.parse_staff_lines, staff.COLUMNS),
    "retail_sales": Dataset("retail_lines", _full_width_sales, RETAIL_COLUMNS),
    "clickstream": Dataset("click_lines", clicks.parse_click_lines, clicks.EVENT_COLUMNS),
}


def load_files(landed: dict[str, DataFrame], output: str) -> DataFrame:
    """Load lines by dataset name into ``output``, and account for every line.

    Writes ``<dataset>`` (typed rows) and ``<dataset>_rejected`` (file, line
    number, original line and reason) as Parquet.  Returns per dataset and file how
    many lines were skipped (blank or header), loaded and rejected.  A bad number
    in a full-width card transaction or risk score fails the load with no output.
    """
    spark = next(iter(landed.values())).sparkSession
    use_utc(spark)
    if "merchant_risk" in landed:
        DATASETS["merchant_risk"].parse(landed["merchant_risk"]).write.format("noop").mode("overwrite").save()

    def writer(name: str) -> Callable[[DataFrame, str], None]:
        return lambda rows, kind: rows.write.parquet(f"{output}/{name}{kind}")

    for name, dataset in DATASETS.items():
        if name in landed:
            split_load(landed[name], dataset, writer(name))
    counts = [
        spark.read.parquet(f"{output}/{name}_counts").select(F.lit(name).alias("dataset"), "*") for name in DATASETS if name in landed
    ]
    return reduce(DataFrame.unionByName, counts)


def split_load(lines: DataFrame, dataset: Dataset, write: Callable[[DataFrame, str], None]) -> None:
    """Parse lines once and ``write`` three tables: typed rows, ``_rejected`` lines, and ``_counts`` per file.

    The typed rows come first: if a bad number fails them, nothing is written.
    """
    parsed = dataset.parse(lines).persist(StorageLevel.DISK_ONLY)
    try:
        valid = F.col("reject_reason").isNull()
        write(dataset.table(parsed.where(valid).select(*dataset.columns)), "")
        write(parsed.where(~valid).select("file", "line_no", "line", F.col("reject_reason").alias("reason")), "_rejected")
        found = parsed.groupBy("file").agg(F.count_if(valid).alias("loaded"), F.count_if(~valid).alias("rejected"))
        n_lines = lines.groupBy("file").agg(F.count("*").alias("lines"))
        loaded, rejected = (F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded", "rejected"))
        # All other lines are blank or headers.
        counts = n_lines.join(found, "file", "left").select("file", "lines", loaded, rejected)
        write(counts.select("file", "lines", (F.col("lines") - F.col("loaded") - F.col("rejected")).alias("skipped"), "loaded", "rejected"), "_counts")
    finally:
        parsed.unpersist()


def load_landed_files(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Load the landed files of every dataset; ``output`` is a new folder unless it is named."""
    landed = {name: read_fact_lines(spark, tables_dir, d.lines) for name, d in DATASETS.items()}
    return load_files(landed, output or fresh_path(spark, "landed"))


def column_profile(lines: DataFrame) -> DataFrame:
    """Fields, empty fields, distinct texts and narrowest type of each column of CSV files.

    The first line of a file that is not blank names its columns; later copies of
    it are skipped.  Equal texts are merged first, so that each is typed once.
    """
    data = lines.select("file", "line_no", strip_ws("line").alias("_text")).where("_text <> ''")

    def fields(column: str):
        return F.transform(csv_fields(F.col(column)), decode_field)

    # One row per file, stored so that neither the search for headers nor their split is repeated.
    scratch_root(lines.sparkSession)
    headers = data.groupBy("file").agg(F.min(F.struct("line_no", "_text"))["_text"].alias("_header"))
    headers = headers.withColumn("_names", fields("_header")).checkpoint()
    rows = join_lookup(data, headers, ["file"], "inner").where("_text <> _header")

    # Files without data lines still have columns, so each header adds its names without a field.
    pairs = rows.select(F.arrays_zip(F.col("_names").alias("column_name"), fields("_text").alias("value")).alias("_pairs"))
    named = pairs.select(F.inline("_pairs")).where("column_name IS NOT NULL AND value IS NOT NULL")
    empty = headers.select(F.explode("_names").alias("column_name"), F.lit(None).cast("string").alias("value"))
    texts = named.unionByName(empty).groupBy("column_name", "value").agg(F.count("value").alias("_n"))
    value, filled = F.col("value"), F.col("value") != ""
    whole, number = (F.bool_and(F.when(filled, parse(value).isNotNull())) for parse in (parse_long, parse_double))
    return texts.groupBy("column_name").agg(
        F.sum("_n").alias("field_count"),
        F.coalesce(F.sum(F.when(value == "", F.col("_n"))), F.lit(0)).alias("empty_count"),
        F.count_if(filled).alias("distinct_count"),
        F.when(whole, "bigint").when(number, "double").otherwise("string").alias("inferred_type"),
    )


def landed_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every column of all landed files, to choose types and spot dirt before loading."""
    names = sorted(d.lines for d in DATASETS.values())
    profiles = [
        column_profile(read_fact_lines(spark, tables_dir, name)).select(F.lit(name).alias("source"), "*") for name in names
    ]
    return reduce(DataFrame.unionByName, profiles)
