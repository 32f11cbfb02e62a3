"""Stream jobs over made-up landed files: lateness, and a restart after a stop halfway."""

import threading
import time

import pytest

from ledgerline.session import fresh_path
from ledgerline.streaming.io import ARRIVAL_LINE_SCHEMA, await_done, read_landed_lines, start_batch_step

ONE_PARTITION = {"spark.sql.shuffle.partitions": "1"}


@pytest.fixture
def folders(spark):
    root = fresh_path(spark, "stream-test")
    return f"{root}/landing", f"{root}/out", f"{root}/checkpoint"


def _land(spark, landing, first, files):
    """One file per list of lines, numbered from ``first``, landing one after another."""
    for number, lines in enumerate(files, first):
        rows = [(f"f{number}", i + 1, line) for i, line in enumerate(lines)]
        df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
        df = df.selectExpr("*", f"timestamp_seconds({number}) AS landed_at")
        assert df.schema.simpleString() == f"struct<{ARRIVAL_LINE_SCHEMA.replace(' ', ':').replace(',:', ',')}>"
        df.coalesce(1).write.mode("append").parquet(landing)


def _click(clock, kind, user="u"):
    return f"2025-03-01 {clock}:00,{kind},p,1,toys,b,5,{user},s"


# The first two files move the newest event to 10:50, so the fourth finds the
# window that ends at 10:30 closed after 15 minutes of delay, but not after 30.
LATE_PURCHASE = [[_click("10:05", "cart")], [_click("10:50", "view", "v")], [_click("10:51", "view", "v")], [_click("10:10", "purchase")]]
END = [["2100-01-01 00:00:00,view,0,1,c,b,0,end,s"]]


def test_a_large_micro_batch_takes_no_task_per_file(spark, folders):
    landing, _, checkpoint = folders
    lines = spark.createDataFrame([("f", i, "a made-up line") for i in range(40)], "file string, line_no bigint, line string")
    lines.withColumn("part", lines.line_no).repartition(4).write.partitionBy("part").parquet(landing)
    counts = []
    query = start_batch_step(read_landed_lines(spark, landing, files_per_trigger=100), checkpoint, lambda batch, _: counts.append(batch.count()))
    await_done(query)
    assert counts == [40]
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup(str(query.runId)) for s in status.getJobInfo(j).stageIds]
    assert 0 < max(s.numTasks for s in stages) < 40
