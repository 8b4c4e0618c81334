"""Partitioned Parquet outputs of the batch jobs.

Both jobs replace their whole output folder (static overwrite): a rerun after
a stop rewrites everything, so the folder ends up holding one complete copy.
Files of a task or job that did not commit stay in ``_temporary`` folders,
which readers ignore.

Prepared readings are written without a shuffle: the feed arrives roughly in
time order, so each input split falls into a few months. A task keeps the files
of all its months open and appends each row to its own, so the long polyline
texts are never sorted and never spilled (``open_partition_files``). Impact rows
come out of an aggregation hashed on the incident, which scatters every year
over every task; they are regrouped by partition keys first, and adaptive
execution splits a busy year over as many tasks as its bytes call for.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.config import ImpactSettings
from roadpulse.operators.impact import ImpactLevels, levels_of, stack_levels
from roadpulse.operators.incidents import reports_in_period
from roadpulse.operators.readings import prepare_readings, prepared_in_period
from roadpulse.sources.tables import read_collision_csv, read_csv_with_header

READING_PARTITIONS = ("year", "month")
IMPACT_PARTITIONS = ("year", "region_size")
#: Partition files that a task keeps open at once: more than ten years of months.
OPEN_FILES = 150
#: Bytes that an open file gathers before it writes them out; bounds a task's memory.
OPEN_FILE_BYTES = 16 << 20
_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES),
    # a union of parts with one task each keeps these tasks, instead of one task for all
    "spark.sql.unionOutputPartitioning": "false",
}


@contextmanager
def open_partition_files(spark: SparkSession) -> Iterator[None]:
    """Let partitioned writes that start inside keep their files open instead of sorting the rows by partition.

    Rows of a task with more than ``OPEN_FILES`` partitions are sorted from there on.
    """
    before = {key: spark.conf.get(key, None) for key in _WRITE_SETTINGS}
    for key, value in _WRITE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: tuple[str, ...],
    regroup: bool = False,
) -> DataFrame:
    """Replace ``path`` with ``df`` as Parquet partitioned by ``partition_cols``; returns the written table.

    NULL keys get their own folder. An empty table is read back as empty.

    With ``regroup`` the rows are first gathered by partition keys; adaptive
    execution splits large partitions over tasks by the bytes it measures.
    Without, they are written as they are partitioned.
    """
    if regroup:
        df.hint("rebalance", *[F.col(c) for c in partition_cols]).write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    else:
        with open_partition_files(df.sparkSession):
            df.write.mode("overwrite").option("parquet.block.size", OPEN_FILE_BYTES).partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_prepared_readings(raw_readings: DataFrame, path: str) -> DataFrame:
    """Prepare the raw feed and replace ``path`` with it, partitioned by year and month.

    Rows whose time does not parse land in the NULL partition
    (``year=__HIVE_DEFAULT_PARTITION__``).
    """
    return write_partitioned(prepare_readings(raw_readings), path, READING_PARTITIONS)


def write_incident_impact(levels: ImpactLevels, path: str, settings: ImpactSettings = ImpactSettings()) -> DataFrame:
    """Replace ``path`` with the three impact levels, partitioned by crash year and region size."""
    return write_partitioned(stack_levels(levels, settings), path, IMPACT_PARTITIONS, regroup=True)


def write_impact_from_prepared(
    prepared: DataFrame, raw_reports: DataFrame, path: str, settings: ImpactSettings = ImpactSettings()
) -> DataFrame:
    """Replace ``path`` with the impact measured on stored prepared readings.

    Only the months of the analysed period are read. The result is that of the
    raw feed the readings were prepared from.
    """
    readings = prepared_in_period(prepared, settings.period)
    levels = levels_of(readings, reports_in_period(raw_reports, settings.period), settings)
    return write_incident_impact(levels, path, settings)


def write_impact_from_csv(
    spark: SparkSession,
    readings_csv: str,
    reports_csv: str,
    prepared_path: str,
    impact_path: str,
    settings: ImpactSettings = ImpactSettings(),
) -> DataFrame:
    """Run the whole analysis from its two CSV exports: prepare the readings, then measure the impact.

    Replaces the prepared readings and the impact; returns the written impact.
    """
    prepared = write_prepared_readings(read_csv_with_header(spark, readings_csv), prepared_path)
    return write_impact_from_prepared(prepared, read_collision_csv(spark, reports_csv), impact_path, settings)
