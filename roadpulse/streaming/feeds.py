"""Structured Streaming jobs over the reading, report and log feeds.

Each feed is a folder that receives Parquet files as rows arrive. Two kinds of
sink are used:

- Row-for-row jobs (prepared readings, quarantined readings) write through the
  Parquet file sink. It records every committed micro-batch in its own log
  (``_spark_metadata``) and the checkpoint records the source offsets, so a
  restart replays an unfinished batch and readers never see its files twice.
- Aggregating jobs keep no unbounded streaming state. Each micro-batch is
  reduced to partial aggregates (counts and sums) and written to partition
  ``batch_id=<id>`` of a partials folder, replacing that partition. A batch
  replayed after a restart rewrites the same partition with the same rows, so
  nothing counts twice. The current result is the sum of all partials, which
  a reader computes with an ordinary grouped aggregation; rows arriving late,
  however late, still count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadpulse.operators.incidents import collisions_per_month
from roadpulse.operators.logs import finished_tasks
from roadpulse.operators.readings import parsed_readings, prepare_readings, quarantine_readings
from roadpulse.plans.incremental import read_stored

BATCH_COLUMN = "batch_id"


def feed_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that arrive under ``path``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_file_sink(
    stream: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    partition_cols: tuple[str, ...] = (),
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append ``stream`` to a Parquet file sink with exactly-once commits."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_path).outputMode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    return _trigger(writer, available_now, interval).start(sink_path)


def start_prepare_readings(stream: DataFrame, sink_path: str, checkpoint_path: str, **trigger) -> StreamingQuery:
    """Prepare raw readings as they arrive into the layout of the batch preparation (year, month).

    Run the stream inside ``open_partition_files`` to keep its rows from being sorted by month in every batch.
    """
    return start_file_sink(prepare_readings(stream), sink_path, checkpoint_path, ("year", "month"), **trigger)


def start_quarantine_readings(stream: DataFrame, sink_path: str, checkpoint_path: str, **trigger) -> StreamingQuery:
    """Divert readings that fail the time, speed or polyline checks into their own sink."""
    return start_file_sink(quarantine_readings(stream), sink_path, checkpoint_path, **trigger)


def start_partials(
    stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    partials_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Reduce each micro-batch with ``partial`` and store it as partition ``batch_id`` of ``partials_path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = partial(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(partials_path)
        )

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start()


# ------------------------------------------------------------ link speed windows

WINDOW_MINUTES = 15


def link_window_partials(batch: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per link and ``minutes``-long window aligned to the hour: rows, speed sum and speed count."""
    df = parsed_readings(batch).where(F.col("reading_time").isNotNull())
    w = F.window("reading_time", f"{minutes} minutes")
    return df.groupBy("link_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("speed").alias("speed_sum"),
        F.count("speed").alias("speed_count"),
    ).select("link_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "speed_sum", "speed_count")


def link_speed_windows(partials: DataFrame) -> DataFrame:
    """Current readings and mean speed per link and window from the stored partials."""
    agg = partials.groupBy("link_id", "window_start", "window_end").agg(
        F.sum("readings").alias("readings"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_count").alias("speed_count"),
    )
    mean = F.when(F.col("speed_count") > 0, F.col("speed_sum") / F.col("speed_count"))
    return agg.select("link_id", "window_start", "window_end", "readings", mean.alias("mean_speed"))


# ------------------------------------------------------------ executor workload


def executor_partials(batch: DataFrame) -> DataFrame:
    """Per executor id: finished tasks and their total time in one micro-batch of log lines."""
    return finished_tasks(batch).groupBy("executor_id").agg(
        F.count(F.lit(1)).alias("task_count"), F.sum("duration_ms").alias("total_ms")
    )


def executor_workload_totals(partials: DataFrame) -> DataFrame:
    """Current finished tasks and working time per executor from the stored partials."""
    agg = partials.groupBy("executor_id").agg(
        F.sum("task_count").alias("task_count"), F.sum("total_ms").alias("total_ms")
    )
    return agg.withColumn("total_seconds", F.col("total_ms") / F.lit(1000.0))


# ------------------------------------------------------------ collision counts


def collision_count_partials(batch: DataFrame) -> DataFrame:
    """Per crash month: reports, injured and killed in one micro-batch (NULL sums where no figure is known)."""
    return collisions_per_month(batch)


def collision_counts(partials: DataFrame) -> DataFrame:
    """Current reports, injured and killed per crash month; a sum with no known figure stays NULL."""
    return partials.groupBy("year", "month").agg(
        F.sum("reports").alias("reports"),
        F.sum("persons_injured").alias("persons_injured"),
        F.sum("persons_killed").alias("persons_killed"),
    )


def read_partials(spark: SparkSession, partials_path: str, schema: StructType) -> DataFrame:
    """All stored partials; ``schema`` is that of the function that makes them."""
    return read_stored(spark, partials_path, schema)
