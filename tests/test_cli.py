"""The command-line jobs read raw CSV text and write the expected files."""

import csv
import glob
import json
import os
import tempfile

from ledgerline.cli import read_lines, run_job
from ledgerline.plans.staff import read_salary_summary


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _csv_rows(folder):
    out = []
    for p in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(p, encoding="utf-8") as f:
            out.extend(csv.DictReader(f))
    return out


def _json_rows(folder):
    out = []
    for p in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(p, encoding="utf-8") as f:
            out.extend(json.loads(line) for line in f if line.strip())
    return out


def test_salary_job_from_raw_csv(spark):
    # Made-up employees; the third line has a bad salary, the fourth is short,
    # the header appears twice and one department name holds a quoted comma.
    root = tempfile.mkdtemp(prefix="cli-salary-")
    text = (
        "employee_id,name,age,gender,department,job_title,experience_years,education_level,location,salary\n"
        "1,Ann,30,F,Sales,Rep,3,BSc,Oslo,1000.005\n"
        "2,Bo,40,M,Sales,Lead,10,MSc,Oslo,2000\n"
        "3,Cy,41,M,Sales,Lead,10,MSc,Oslo,abc\n"
        "4,Di,22\n"
        "employee_id,name,age,gender,department,job_title,experience_years,education_level,location,salary\n"
        '5,Ed,50,M,"R&D, Labs",Head,20,PhD,Rome,3000.125\n'
    )
    src = _write(f"{root}/in", "staff.csv", text)
    run_job(spark, "salary", read_lines(spark, src, "text"), f"{root}/out")
    rows = {r["Department"]: r["Average_Salary"] for r in _csv_rows(f"{root}/out")}
    assert rows == {"Sales": "1500.00", "R&D, Labs": "3000.13"}
    assert {tuple(r) for r in read_salary_summary(spark, f"{root}/out").collect()} == {("Sales", 1500.0), ("R&D, Labs", 3000.13)}


def test_text_is_not_shuffled_for_line_numbers(spark, tmp_path):
    texts = {f"{name}.csv": [f"{name} line {i}" for i in range(n)] for name, n in (("a", 5000), ("b", 3))}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        numbered, plain = (read_lines(spark, str(tmp_path), "text", n) for n in (True, False))
        found = {(r.file.rsplit("/", 1)[1], r.line_no, r.line) for r in numbered.collect()}
        assert found == {(name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)}
        assert {r.line for r in plain.collect()} == {r[2] for r in found}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (numbered, plain)]
    assert "BroadcastHashJoin" in plans[0] and not any("hashpartitioning" in plan for plan in plans)
    assert "Join" not in plans[1]


def test_monthly_sales_job_from_raw_csv(spark):
    # Made-up sales lines: one negative amount, one bad date, one blank line.
    root = tempfile.mkdtemp(prefix="cli-retail-")
    text = (
        "transaction_id,date,customer_id,gender,age,product_category,quantity,price_per_unit,total_amount\n"
        "1,2023-11-05,C1,F,30,Beauty,1,50,50\n"
        "2,2023-11-24,C2,M,31,Beauty,2,25,50.10\n"
        "\n"
        "3,2023-11-30,C3,M,32,Beauty,1,10,-5\n"
        "4,2023-13-01,C4,F,33,Beauty,1,10,10\n"
        "5,2024-1-2,C5,F,34,Books,1,7,7\n"
    )
    src = _write(f"{root}/in", "sales.csv", text)
    run_job(spark, "monthly-sales", read_lines(spark, src, "text"), f"{root}/out")
    rows = sorted((r["product_category"], r["year"], r["month"], r["month_name"], r["total_amount"]) for r in _json_rows(f"{root}/out"))
    assert rows == [("Beauty", 2023, "11", "November", 100.1), ("Books", 2024, "01", "January", 7.0)]


def test_abandoned_carts_job_from_raw_csv(spark):
    # Made-up clicks in both layouts: user u1 carts and leaves, u2 carts and buys.
    root = tempfile.mkdtemp(prefix="cli-clicks-")
    text = (
        "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
        "2024-03-01 10:01:00 UTC,view,p1,c,cat,b,9.99,u1,s1\n"
        "2024-03-01 10:02:00 UTC,cart,p1,c,cat,b,9.99,u1,s1\n"
        "2024-03-01 10:03:00 UTC,CART,p2,c,cat,b,,u1,s1\n"
        "e9,2024-03-01T10:05:00Z,u2,cart,p3,toys,5.00\n"
        "e10,2024-03-01T10:06:00Z,u2,purchase,p3,toys,5.00\n"
    )
    src = _write(f"{root}/in", "clicks.csv", text)
    run_job(spark, "abandoned-carts", read_lines(spark, src, "text"), f"{root}/out")
    rows = _json_rows(f"{root}/out")
    assert rows == [
        {
            "user_id": "u1",
            "window_start": "2024-03-01 10:00:00 UTC",
            "window_end": "2024-03-01 10:30:00 UTC",
            "window_duration_minutes": 30,
            "cart_items_count": 2,
            "total_abandoned_value": 9.99,
            "abandoned_products": ["p1", "p2"],
            "session_events_sequence": ["view", "cart", "cart"],
        }
    ]
