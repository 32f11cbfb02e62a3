"""Streaming sources and sinks.

Landed files hold lines (``file, line_no, line`` and, for the clickstream,
``landed_at``) and are read with a declared schema, ``files_per_trigger``
files per micro-batch, oldest modification time first.

Append sinks write JSON Lines with a checkpoint; Spark's file-sink log
makes a restart from the checkpoint neither lose nor repeat rows.  Update
and per-batch outputs go to folders named by batch id and are overwritten
when a batch is replayed, so every batch is written exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LINE_SCHEMA = "file string, line_no bigint, line string"
ARRIVAL_LINE_SCHEMA = "file string, line_no bigint, line string, landed_at timestamp"
# Microsecond timestamps in JSON Lines output.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_landed_lines(
    spark: SparkSession, landing: str, schema: str = LINE_SCHEMA, files_per_trigger: int = 1, fmt: str = "parquet"
) -> DataFrame:
    """Stream the line files landing in ``landing``; no file is too old to be read.

    The files of a large micro-batch are listed by one task per core.  Spark's default
    is a task per file, which takes seconds for a thousand files.  The file source asks
    the session for this setting at every micro-batch, so the session keeps it.
    """
    cores = spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > cores:
        spark.conf.set(LISTING_TASKS, cores)
    return (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "100000000d")
        .load(landing)
    )


@dataclass(frozen=True)
class Pace:
    """How a stream query runs.

    ``every`` is the time between micro-batches, such as ``"1 minute"``: the query
    then runs until it is stopped.  Without it, the query ends when every landed
    file is processed.  ``conf`` holds session settings for the start of the query,
    which it keeps, such as the number of state partitions
    (``spark.sql.shuffle.partitions`` at the first start of a checkpoint).
    """

    files_per_trigger: int = 1
    every: str | None = None
    conf: Mapping[str, str] = field(default_factory=dict)


def _start(df: DataFrame, writer: DataStreamWriter, checkpoint: str, pace: Pace) -> StreamingQuery:
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    spark = df.sparkSession
    previous = {k: spark.conf.get(k, None) for k in pace.conf}
    for k, v in pace.conf.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_json_append(df: DataFrame, output: str, checkpoint: str, pace: Pace = Pace()) -> StreamingQuery:
    """Append rows as JSON Lines to ``output``."""
    writer = df.writeStream.format("json").option("path", output).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    return _start(df, writer.outputMode("append"), checkpoint, pace)


def start_per_batch(
    df: DataFrame, output: str, checkpoint: str, transform: Callable[[DataFrame], DataFrame], pace: Pace = Pace()
) -> StreamingQuery:
    """Apply a batch ``transform`` to each micro-batch alone (no state) and write it by batch id."""
    return _start(df, df.writeStream.foreachBatch(_batch_writer(output, transform)), checkpoint, pace)


def start_batch_step(
    df: DataFrame, checkpoint: str, step: Callable[[DataFrame, int], None], mode: str = "append", pace: Pace = Pace()
) -> StreamingQuery:
    """Run ``step`` with the rows and the number of every micro-batch.

    A batch that was stopped halfway is run again with the same rows and number, so
    ``step`` must leave the same result when it is repeated.
    """
    return _start(df, df.writeStream.foreachBatch(step).outputMode(mode), checkpoint, pace)


def write_batch(rows: DataFrame, output: str, batch_id: int) -> None:
    """Write the rows of a micro-batch to its own folder, replacing what an earlier attempt left there."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")


def _batch_writer(
    output: str, transform: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch), output, batch_id)

    return write


def await_done(query: StreamingQuery) -> None:
    """Wait until a query ends, however long it runs; raise if it failed."""
    query.awaitTermination()
    if (error := query.exception()) is not None:
        raise RuntimeError(str(error))


def read_json_output(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read the committed rows of a JSON Lines stream output."""
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(output)


def read_batch_versions(spark: SparkSession, output: str) -> DataFrame:
    """Read every batch folder written by :func:`write_batch`."""
    return spark.read.parquet(output)
