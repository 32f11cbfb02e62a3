"""Command-line entry for the four end-to-end jobs and for loading landed files.

Run with ``python -m ledgerline`` or submit ``ledgerline/cli.py`` with
``spark-submit``::

    python -m ledgerline salary --input 'landing/employees/*.csv' --output out/salary
    python -m ledgerline monthly-sales --input sales.csv --output out/monthly
    python -m ledgerline abandoned-carts --input clicks/ --output out/carts
    python -m ledgerline rolling-summary --input tx/ --risk risk.csv --output out/rolling
    python -m ledgerline load --dataset employees --input 'landing/employees/*.csv' --output warehouse

``--input`` is read as raw CSV text (files, folders or globs on any
Hadoop-compatible file system).  With ``--input-format parquet`` (or any
other Spark format) it is read as a table of landed lines with columns
``file``, ``line_no`` and ``line``.  The salary summary is written as CSV
with a header and two decimals; the other jobs write JSON Lines.  ``load``
writes the typed table, the rejected lines and the line counts per file.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import cards, clicks, landed, retail, staff
from ledgerline.session import use_utc
from ledgerline.sinks.files import write_ndjson
from ledgerline.sources.lines import read_line_table, read_text_lines

JOBS = ("salary", "monthly-sales", "abandoned-carts", "rolling-summary", "load")
# Jobs that name lines by number, in their output or in the message about a bad one.
NUMBERED_JOBS = ("rolling-summary", "load")


def read_lines(spark: SparkSession, path: str, fmt: str, numbered: bool = True) -> DataFrame:
    """Lines of ``path``: raw text when ``fmt`` is ``text``, else a line table."""
    if fmt == "text":
        return read_text_lines(spark, path, numbered)
    return read_line_table(spark, path, fmt)


def run_job(
    spark: SparkSession, job: str, lines: DataFrame, output: str, risk_lines: DataFrame | None = None,
    dataset: str | None = None,
) -> None:
    """Run ``job`` over ``lines`` and write its result to ``output``."""
    use_utc(spark)
    if job == "salary":
        staff.write_salary_summary(staff.salary_by_department(staff.employees(lines, ["department", "salary"])), output)
    elif job == "monthly-sales":
        sales = retail.parse_retail_lines(lines, retail.SALE_FIELDS)
        retail.write_monthly_sales(retail.monthly_sales(sales.filter(sales.reject_reason.isNull())), output)
    elif job == "abandoned-carts":
        write_ndjson(clicks.detect_abandoned_carts(clicks.valid_events(lines, clicks.CART_COLUMNS)), output)
    elif job == "rolling-summary":
        if risk_lines is None:
            raise ValueError("rolling-summary needs --risk")
        lookup = cards.merchant_risk_lookup(cards.parse_risk_lines(risk_lines))
        summary = cards.rolling_summary(cards.enrich_with_risk(cards.parse_card_lines(lines), lookup))
        write_ndjson(summary, output)
    elif job == "load":
        if dataset not in landed.DATASETS:
            raise ValueError(f"load needs --dataset, one of {', '.join(landed.DATASETS)}")
        write_ndjson(landed.load_files({dataset: lines}, output), f"{output}/{dataset}_line_counts")
    else:
        raise ValueError(f"unknown job {job!r}; expected one of {', '.join(JOBS)}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--input", required=True, help="CSV files, folder or glob (or a line table)")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--risk", help="merchant-risk CSV (rolling-summary only)")
    parser.add_argument("--dataset", choices=landed.DATASETS, help="what the files hold (load only)")
    parser.add_argument("--input-format", default="text", help="text (default), parquet, orc, ...")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    lines = read_lines(spark, args.input, args.input_format, args.job in NUMBERED_JOBS)
    risk = read_lines(spark, args.risk, args.input_format) if args.risk else None
    run_job(spark, args.job, lines, args.output, risk, args.dataset)


if __name__ == "__main__":
    main()
