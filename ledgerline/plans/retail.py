"""Retail sales: ingest, validation, monthly revenue and its report.

Layout (9 fields, extra fields ignored): ``Transaction ID, Date, Customer ID,
Gender, Age, Product Category, Quantity, Price per Unit, Total Amount``.
Ingest keeps all nine as trimmed text.  A sale counts when its total amount
is a number ``>= 0`` and its date is a real ``YYYY-M-D`` calendar date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.numbers import double_or_null, exact_parts, exact_sum, finite, merged_sum, rounded_total
from ledgerline.operators.aggregates import grand_totals
from ledgerline.operators.reports import first_n
from ledgerline.plans.common import materialize
from ledgerline.session import fresh_path, use_utc
from ledgerline.sinks.files import write_ndjson
from ledgerline.sources.formats import read_ndjson
from ledgerline.sources.lines import read_fact_lines
from ledgerline.sources.records import field, n_fields, split_records

HEADER_PREFIXES = ("Transaction ID",)
MIN_FIELDS = 9
FIELDS = [
    "transaction_id", "date", "customer_id", "gender", "age",
    "product_category", "quantity", "price_per_unit", "total_amount",
]
# What the summaries of sales need.
SALE_FIELDS = ("date", "customer_id", "product_category", "total_amount")
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
MONTHLY_SCHEMA = "product_category string, year int, month string, month_name string, total_amount double"
MONTHLY_KEYS = ["product_category", "year", "month"]


def parse_retail_lines(lines: DataFrame, fields: Sequence[str] = tuple(FIELDS)) -> DataFrame:
    """Every data line with its text fields, parsed amount and date, and ``reject_reason``.

    Only the text fields named are decoded; date and total amount must be among them.

    ``reject_reason`` is NULL for a usable sale, else ``short``,
    ``bad_amount`` or ``bad_date`` (the first that applies).
    """
    records = split_records(lines, HEADER_PREFIXES)
    with_text = materialize(
        records,
        list(lines.columns),
        [n_fields().alias("n_fields"), *[F.coalesce(field(i), F.lit("")).alias(n) for i, n in enumerate(FIELDS) if n in fields]],
    )
    amount = double_or_null(F.col("total_amount"))
    date = F.when(F.col("date").rlike(DATE_PATTERN), F.try_to_date(F.col("date"), "yyyy-M-d"))
    raw = materialize(with_text, with_text.columns, [amount.alias("_amount"), date.alias("sale_date")])
    parsed = raw.select(*with_text.columns, finite(F.col("_amount")).alias("amount"), "sale_date")
    reason = (
        F.when(F.col("n_fields") < MIN_FIELDS, F.lit("short"))
        .when(~F.coalesce(F.col("amount") >= 0, F.lit(False)), F.lit("bad_amount"))
        .when(F.col("sale_date").isNull(), F.lit("bad_date"))
    )
    return parsed.withColumn("reject_reason", reason)


def retail_records(spark: SparkSession, tables_dir: str, fields: Sequence[str] = tuple(FIELDS)) -> DataFrame:
    use_utc(spark)
    return parse_retail_lines(read_fact_lines(spark, tables_dir, "retail_lines"), fields)


def usable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_records(spark, tables_dir, SALE_FIELDS).filter(F.col("reject_reason").isNull())


def full_width_sales(lines: DataFrame) -> DataFrame:
    return parse_retail_lines(lines).filter(F.col("n_fields") >= MIN_FIELDS).select("file", "line_no", *FIELDS)


def ingest_retail_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All full-width retail lines as nine trimmed text fields."""
    use_utc(spark)
    return full_width_sales(read_fact_lines(spark, tables_dir, "retail_lines"))


def rejected_retail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail data lines that do not contribute to monthly sales, with the reason."""
    rows = retail_records(spark, tables_dir, SALE_FIELDS).filter(F.col("reject_reason").isNotNull())
    return rows.select("file", "line_no", "line", F.col("reject_reason").alias("reason"))


def valid_retail_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-width retail rows whose total amount is a number >= 0 (the date is not checked)."""
    rows = retail_records(spark, tables_dir).filter(
        (F.col("n_fields") >= MIN_FIELDS) & (F.col("amount") >= 0)
    )
    return rows.select("file", "line_no", "transaction_id", "date", "product_category", "amount")


def monthly_sales(sales: DataFrame, *more: Column, by: Sequence[str] = ()) -> DataFrame:
    """Revenue per category, year and month, summed exactly and rounded to 2 places.

    ``more`` are further aggregates to return, and ``by`` further columns to group by.
    """
    d = F.col("sale_date")
    return sales.groupBy(
        *by,
        "product_category",
        F.year(d).cast("int").alias("year"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
    ).agg(rounded_total(exact_sum(F.col("amount")), 2).alias("total_amount"), *more)


def retail_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product category, year and calendar month."""
    return monthly_sales(usable_sales(spark, tables_dir))


def write_monthly_sales(monthly: DataFrame, output: str) -> None:
    write_ndjson(monthly.select(*[c.split()[0] for c in MONTHLY_SCHEMA.split(", ")]), output)


def read_monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read monthly-sales JSON Lines shards back with their declared schema."""
    return read_ndjson(spark, path, MONTHLY_SCHEMA)


def reload_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write monthly sales as JSON Lines into a fresh folder and read every shard back."""
    out = fresh_path(spark, "monthly-sales")
    write_monthly_sales(retail_monthly_sales(spark, tables_dir), out)
    return read_monthly_sales(spark, out)


def monthly_sales_grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of category-month groups and their grand total."""
    return grand_totals(retail_monthly_sales(spark, tables_dir), "total_amount", "group_count", "grand_total")


def first_monthly_groups(spark: SparkSession, tables_dir: str, count: int = 10) -> DataFrame:
    """The first category-month groups in category, year and month order."""
    return first_n(retail_monthly_sales(spark, tables_dir), MONTHLY_KEYS, count)


def category_monthly_sales_report(spark: SparkSession, tables_dir: str, count: int = 10) -> DataFrame:
    """Write monthly sales, read them back, and report count, grand total and first rows.

    The report is computed from the files read back, as a consumer of the
    output would see it.
    """
    reloaded = reload_monthly_sales(spark, tables_dir)
    totals = grand_totals(reloaded, "total_amount", "group_count", "grand_total").first()
    return first_n(reloaded, MONTHLY_KEYS, count).select(
        "*",
        F.lit(totals["group_count"]).cast("bigint").alias("group_count"),
        F.lit(totals["grand_total"]).cast("double").alias("grand_total"),
    )


def customer_retail_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, valid purchases, total spend, first and last sale date."""
    sales = usable_sales(spark, tables_dir)
    return sales.groupBy("customer_id").agg(
        F.count("*").alias("purchases"),
        rounded_total(exact_sum(F.col("amount")), 2).alias("total_amount"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )


def customer_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and calendar month, valid purchases and spend.

    Count and sum aggregate partially before the shuffle, so a customer
    holding a large share of the sales still leaves each task one partial
    row per customer and month.
    """
    sales = usable_sales(spark, tables_dir)
    d = F.col("sale_date")
    return sales.groupBy(
        "customer_id", F.year(d).cast("int").alias("year"), F.date_format(d, "MM").alias("month"),
    ).agg(
        F.count("*").alias("purchases"),
        rounded_total(exact_sum(F.col("amount")), 2).alias("total_amount"),
    )


def retail_revenue_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total valid revenue and sale count per product category over all dates."""
    sales = usable_sales(spark, tables_dir)
    return sales.groupBy("product_category").agg(
        F.count("*").alias("sales"), rounded_total(exact_sum(F.col("amount")), 2).alias("total_amount")
    )


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers come back, by month of first purchase and months since.

    Sales are first reduced to one row per customer and month.  Everyone buys
    in the first month of their cohort, so its buyers are the whole cohort.
    """
    month = F.trunc("sale_date", "month")
    monthly = usable_sales(spark, tables_dir).groupBy("customer_id", month.alias("_month")).agg(
        exact_sum(F.col("amount")).alias("_amount")
    )
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    since = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    cohorts = monthly.withColumn("cohort_month", first).groupBy(
        "cohort_month", since.cast("int").alias("months_since")
    ).agg(F.count("*").alias("active_customers"), merged_sum("_amount").alias("_amount"))
    members = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", members).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        rounded_total(F.col("_amount"), 2).alias("total_amount"),
    )


def category_sales_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per category against the month before and the year before, with the year to date.

    Categories have a row for every month from their first sale to their last; a
    month without sales counts as 0.
    """
    monthly = retail_monthly_sales(spark, tables_dir).select(
        "product_category", F.make_date("year", F.col("month").cast("int"), F.lit(1)).alias("month_start"), "total_amount"
    )
    every = F.explode(F.sequence(F.min("month_start"), F.max("month_start"), F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    months = monthly.groupBy("product_category").agg(every)
    filled = months.join(monthly, ["product_category", "month_start"], "left").withColumn("total_amount", F.coalesce("total_amount", F.lit(0.0)))

    by_month = Window.partitionBy("product_category").orderBy("month_start")
    this_year = Window.partitionBy("product_category", F.year("month_start")).orderBy("month_start")
    so_far = F.struct(*(F.sum(part).over(this_year).alias(name) for name, part in exact_parts(F.col("total_amount")).items()))

    def growth(since: str) -> Column:
        return F.when(F.col(since) != 0, F.col("total_amount") / F.col(since) - 1)

    return filled.select(
        "product_category", "month_start", "total_amount", so_far.alias("_so_far"),
        F.lag("total_amount").over(by_month).alias("previous_month_amount"), F.lag("total_amount", 12).over(by_month).alias("last_year_amount"),
    ).select(
        "product_category", "month_start", "total_amount", rounded_total(F.col("_so_far"), 2).alias("year_to_date"),
        "previous_month_amount", "last_year_amount", growth("previous_month_amount").alias("month_growth"), growth("last_year_amount").alias("year_growth"),
    )
