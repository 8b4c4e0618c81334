"""Readers for the three raw feeds.

The feeds arrive either as Parquet tables (one folder or file per feed) or as
gzip CSV exports with a header. Every column is kept as text; parsing is left to
``roadpulse.functions.text`` so a bad value becomes NULL instead of failing the
read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

SPEED_READINGS = "speed_readings"
DENSE_READINGS = "dense_readings"
COLLISION_REPORTS = "collision_reports"
EXECUTOR_LOG = "executor_log"

# Header names of the collision CSV export, in file order. The export binds
# columns by position, so renamed headers still load into these fields.
COLLISION_CSV_COLUMNS = (
    "CRASH DATE",
    "CRASH TIME",
    "BOROUGH",
    "ZIP CODE",
    "LATITUDE",
    "LONGITUDE",
    "LOCATION",
    "ON STREET NAME",
    "CROSS STREET NAME",
    "OFF STREET NAME",
    "NUMBER OF PERSONS INJURED",
    "NUMBER OF PERSONS KILLED",
    "NUMBER OF PEDESTRIANS INJURED",
    "NUMBER OF PEDESTRIANS KILLED",
    "NUMBER OF CYCLIST INJURED",
    "NUMBER OF CYCLIST KILLED",
    "NUMBER OF MOTORIST INJURED",
    "NUMBER OF MOTORIST KILLED",
    "CONTRIBUTING FACTOR VEHICLE 1",
    "CONTRIBUTING FACTOR VEHICLE 2",
    "CONTRIBUTING FACTOR VEHICLE 3",
    "CONTRIBUTING FACTOR VEHICLE 4",
    "CONTRIBUTING FACTOR VEHICLE 5",
    "COLLISION_ID",
    "VEHICLE TYPE CODE 1",
    "VEHICLE TYPE CODE 2",
    "VEHICLE TYPE CODE 3",
    "VEHICLE TYPE CODE 4",
    "VEHICLE TYPE CODE 5",
)


def snake_case(name: str) -> str:
    """``CRASH DATE`` -> ``crash_date``: the column naming used by the Parquet tables."""
    return "_".join(name.strip().lower().replace("-", " ").split())


def table_path(base_dir: str, name: str) -> str:
    """Path of a feed under a folder holding ``<name>.parquet`` files or folders."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def speed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SPEED_READINGS)


def dense_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of times when many links reported at once, with the columns of the speed readings."""
    return read_table(spark, base_dir, DENSE_READINGS)


def collision_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, COLLISION_REPORTS)


def executor_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EXECUTOR_LOG)


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export (gzip or plain) with columns named by its header, all text.

    Header names are converted to snake case so the result lines up with the
    Parquet tables (``DATA_AS_OF`` -> ``data_as_of``). Quotes inside values are
    doubled as in RFC 4180 exports, so backslashes in encoded polylines stay
    literal, and values may hold line breaks. CSV has no empty text distinct
    from a missing value: both load as NULL, which the parsers treat alike.
    Every file is read by one task, as gzip files are anyway; an export of many
    files is read in parallel.
    """
    df = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return df.toDF(*[snake_case(c) for c in df.columns])


def collision_csv_schema() -> StructType:
    return StructType([StructField(snake_case(c), StringType(), True) for c in COLLISION_CSV_COLUMNS])


def read_collision_csv(spark: SparkSession, path: str) -> DataFrame:
    """The collision CSV export, bound by position to the 29 known fields.

    ``collision_id`` becomes a bigint key like in the Parquet table; quoted
    commas (as in ``LOCATION``) are handled by the CSV reader.
    """
    df = (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("multiLine", True)
        .schema(collision_csv_schema())
        .csv(path)
    )
    return df.withColumn("collision_id", F.col("collision_id").try_cast(LongType()))


def read_log_lines(spark: SparkSession, paths: str | list[str], app_id: str | None = None) -> DataFrame:
    """Plain-text driver logs as ``(line_id, app_id, value)``, one row per line.

    ``line_id`` increases with the line's position within each file; ``app_id``
    defaults to the file name. Line order matters only for repeated-line
    checks, so the ids are derived from the file position, not from a
    row-number window over the whole log.
    """
    df = spark.read.text(paths).withColumn("file", F.input_file_name())
    df = df.withColumn("line_id", F.monotonically_increasing_id())
    name = F.regexp_extract("file", r"([^/]+)$", 1)
    return df.select(
        "line_id",
        (F.lit(app_id) if app_id is not None else name).alias("app_id"),
        "value",
    )
