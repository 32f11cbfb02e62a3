"""Loading and profiling landed files, over made-up lines."""

import os

import pytest

from ledgerline.cli import read_lines, run_job
from ledgerline.plans.landed import column_profile, load_files
from ledgerline.session import fresh_path

LINES = "file string, line_no bigint, line string"


def _lines(spark, **files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES)


def test_load_accounts_for_every_line(spark):
    staff = _lines(
        spark,
        a=["Employee_ID,Name", "1,Ann,30,F,Ops,Rep,3,BSc,Oslo,10", "2,Bo,x,F,Ops,Rep,3,BSc,Oslo,10", "3,short", "  ", None],
        b=["Employee_ID,Name"],
    )
    risk = _lines(spark, r=["merchant_category,risk_score", "Travel,0.4", "Travel,0.8,HIGH", "Toys"])
    out = fresh_path(spark, "load-test")
    counts = load_files({"employees": staff, "merchant_risk": risk}, out)
    assert sorted(tuple(r) for r in counts.collect()) == [
        ("employees", "a", 6, 3, 1, 2), ("employees", "b", 1, 1, 0, 0), ("merchant_risk", "r", 4, 1, 2, 1),
    ]
    rejected = spark.read.parquet(f"{out}/employees_rejected").orderBy("line_no")
    assert [(r.line_no, r.line, r.reason) for r in rejected.collect()] == [
        (3, "2,Bo,x,F,Ops,Rep,3,BSc,Oslo,10", "bad_number"), (4, "3,short", "short"),
    ]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/merchant_risk").collect()] == [("Travel", 0.8, "HIGH")]


@pytest.mark.parametrize("bad", ["card_transactions", "merchant_risk"])
def test_bad_number_fails_the_load_without_output(spark, bad):
    good = {"card_transactions": "1,5.0,3,Toys,0,0,50,1,30,0", "merchant_risk": "Toys,0.4"}
    lines = {**good, bad: good[bad].replace("0.4", "high").replace("5.0", "five")}
    out = fresh_path(spark, "load-test")
    with pytest.raises(Exception, match="malformed"):
        load_files({name: _lines(spark, f=[line]) for name, line in lines.items()}, out)
    for name in good:
        with pytest.raises(Exception):
            spark.read.parquet(f"{out}/{name}").count()


def test_profile_follows_the_header_of_each_file(spark):
    lines = _lines(
        spark,
        a=["", " id,price ,note", "1, 2.5,", "id,price,note", "2,3", '3,"4",x,extra', " id,price ,note "],
        b=["note,id", "y,99999999999999999999"],
        c=["unused"],
    )
    got = {r.column_name: tuple(r)[1:] for r in column_profile(lines).collect()}
    assert got == {
        # The second header has no stray space, so it is a data line.
        "id": (5, 0, 5, "string"), "price": (4, 0, 4, "string"), "note": (4, 1, 3, "string"), "unused": (0, 0, 0, "string"),
    }
    typed = _lines(spark, a=["n,x,e", "1,1e3,", "-2,2,"])
    assert {r.column_name: r.inferred_type for r in column_profile(typed).collect()} == {"n": "bigint", "x": "double", "e": "string"}


def test_load_job_reads_raw_csv(spark, tmp_path):
    source = tmp_path / "sales.csv"
    source.write_text("Transaction ID,Date\n1,2024-01-05,C1,F,30,Toys,1,5,5\n2,short\n", encoding="utf-8")
    run_job(spark, "load", read_lines(spark, str(source), "text"), str(tmp_path / "out"), dataset="retail_sales")
    assert spark.read.parquet(str(tmp_path / "out/retail_sales")).first()["product_category"] == "Toys"
    counts = spark.read.json(str(tmp_path / "out/retail_sales_line_counts")).first()
    assert os.path.basename(counts["file"]) == "sales.csv"
    assert [counts[c] for c in ("lines", "skipped", "loaded", "rejected")] == [3, 1, 1, 1]
