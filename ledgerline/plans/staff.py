"""Employees: ingest, quarantine and salary summaries.

Layout (10 fields, extra fields ignored): ``Employee_ID, Name, Age, Gender,
Department, Job_Title, Experience_Years, Education_Level, Location,
Salary``.  A row is valid when the id, age and experience are integers and
the salary is a number; otherwise it is dropped (and quarantined).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import double_or_null, finite, parse_long, rounded_mean
from ledgerline.plans.common import materialize
from ledgerline.session import use_utc
from ledgerline.sinks.files import two_decimals, write_csv
from ledgerline.sources.formats import read_csv_with_header
from ledgerline.sources.lines import read_fact_lines
from ledgerline.sources.records import field, n_fields, split_records

HEADER_PREFIXES = ("Employee_ID",)
MIN_FIELDS = 10
TEXT_FIELDS = {"name": 1, "gender": 3, "department": 4, "job_title": 5, "education_level": 7, "location": 8}
COLUMNS = [
    "file", "line_no", "employee_id", "name", "age", "gender", "department",
    "job_title", "experience_years", "education_level", "location", "salary",
]


def parse_staff_lines(lines: DataFrame, text_fields: Sequence[str] = tuple(TEXT_FIELDS)) -> DataFrame:
    """Every data line with typed fields and ``reject_reason`` (NULL when valid).

    Only the text fields named are decoded.
    """
    records = split_records(lines, HEADER_PREFIXES)
    numbers = {"employee_id": 0, "age": 2, "experience_years": 6, "salary": 9}
    texts = materialize(
        records,
        list(lines.columns),
        [
            n_fields().alias("n_fields"),
            *[field(i).alias(f"_{name}") for name, i in numbers.items()],
            *[field(TEXT_FIELDS[name]).alias(name) for name in text_fields],
        ],
    )
    raw = materialize(
        texts,
        [*lines.columns, "n_fields", *text_fields],
        [
            parse_long(F.col("_employee_id")).alias("employee_id"),
            parse_long(F.col("_age")).alias("age"),
            parse_long(F.col("_experience_years")).alias("experience_years"),
            double_or_null(F.col("_salary")).alias("_salary"),
        ],
    )
    parsed = raw.select(
        *lines.columns, "n_fields", "employee_id", "age", "experience_years",
        finite(F.col("_salary")).alias("salary"), *text_fields,
    )
    numbers_ok = (
        F.col("employee_id").isNotNull() & F.col("age").isNotNull()
        & F.col("experience_years").isNotNull() & F.col("salary").isNotNull()
    )
    reason = F.when(F.col("n_fields") < MIN_FIELDS, F.lit("short")).when(~numbers_ok, F.lit("bad_number"))
    return parsed.withColumn("reject_reason", reason)


def employees(lines: DataFrame, columns: Sequence[str] = tuple(COLUMNS)) -> DataFrame:
    """The given columns of valid employees."""
    parsed = parse_staff_lines(lines, [c for c in columns if c in TEXT_FIELDS])
    return parsed.filter(F.col("reject_reason").isNull()).select(*columns)


def ingest_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed employee rows; malformed lines are dropped."""
    use_utc(spark)
    return employees(read_fact_lines(spark, tables_dir, "staff_lines"))


def rejected_employee_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee data lines that ingest drops, with reason ``short`` or ``bad_number``."""
    use_utc(spark)
    parsed = parse_staff_lines(read_fact_lines(spark, tables_dir, "staff_lines"), ())
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "file", "line_no", "line", F.col("reject_reason").alias("reason")
    )


def salary_by_department(rows: DataFrame) -> DataFrame:
    """Mean salary per exact department text, rounded half away from zero to 2 places."""
    return rows.groupBy(F.col("department").alias("Department")).agg(
        rounded_mean(F.col("salary"), 2).alias("Average_Salary")
    )


def dept_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average salary of valid employees per department."""
    use_utc(spark)
    return salary_by_department(employees(read_fact_lines(spark, tables_dir, "staff_lines"), ["department", "salary"]))


def write_salary_summary(summary: DataFrame, output: str) -> None:
    """Write ``Department,Average_Salary`` CSV with two-decimal salaries."""
    write_csv(two_decimals(summary, "Average_Salary"), output)


def read_salary_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary that :func:`write_salary_summary` wrote, by the names in its header."""
    return read_csv_with_header(spark, path).select("Department", F.col("Average_Salary").cast("double").alias("Average_Salary"))


def dept_location_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and average salary per department and location."""
    use_utc(spark)
    rows = employees(read_fact_lines(spark, tables_dir, "staff_lines"), ["department", "location", "salary"])
    return rows.groupBy("department", "location").agg(
        F.count("*").alias("employees"), rounded_mean(F.col("salary"), 2).alias("average_salary")
    )
