"""Tables published as complete, numbered versions.

Each version is written to a folder of its own and entered in the table's list
only when it is complete. The list is what readers go by, so they see all of one
version and nothing of another, whatever is being written or was left by a
stopped run. Earlier versions stay readable by number.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.config import ImpactSettings
from roadpulse.operators.impact import levels_of, stack_levels
from roadpulse.operators.incidents import reports_in_period
from roadpulse.operators.readings import prepared_in_period
from roadpulse.plans.incremental import path_exists
from roadpulse.plans.outputs import IMPACT_PARTITIONS, write_partitioned

VERSIONS_FOLDER = "_versions"
_ENTRY = "version int, folder string, columns string"


def _entries(spark: SparkSession, path: str) -> dict[int, tuple[str, StructType]]:
    """Folder and schema of every complete version."""
    listed = os.path.join(path, VERSIONS_FOLDER)
    if not path_exists(spark, listed):
        return {}
    rows = spark.read.schema(_ENTRY).json(os.path.join(listed, "*")).where("version is not null").collect()
    return {row.version: (row.folder, StructType.fromJson(json.loads(row.columns))) for row in rows}


def published_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions, in order."""
    return sorted(_entries(spark, path))


def publish_version(rows: DataFrame, path: str, version: int, partition_cols: tuple[str, ...] = ()) -> bool:
    """Publish ``rows`` as a version of the table at ``path``; False if that version is there already.

    It becomes the latest if no complete version has a higher number. A run that
    stops midway leaves the table as it was; the same call then publishes the
    version. A version may have no rows.
    """
    spark = rows.sparkSession
    if version in _entries(spark, path):
        return False
    folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
    write_partitioned(rows, os.path.join(path, folder), partition_cols, regroup=bool(partition_cols))
    entry = spark.createDataFrame([(version, folder, rows.schema.json())], _ENTRY)
    # fails if another run entered the version meanwhile, and then leaves that one in place
    entry.coalesce(1).write.mode("error").json(os.path.join(path, VERSIONS_FOLDER, f"{version:010d}"))
    return True


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the table, by default the latest complete one."""
    entries = _entries(spark, path)
    if not entries:
        raise ValueError(f"{path} has no complete version")
    folder, schema = entries[max(entries) if version is None else version]
    return spark.read.schema(schema).parquet(os.path.join(path, folder)).select(*schema.names)


def read_all_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every complete version, with its number in ``version``."""
    numbered = [read_version(spark, path, v).select(F.lit(v).alias("version"), "*") for v in published_versions(spark, path)]
    return reduce(DataFrame.unionByName, numbered)


def publish_impact(prepared: DataFrame, raw_reports: DataFrame, path: str, version: int, settings: ImpactSettings = ImpactSettings()) -> bool:
    """Measure the impact of the settings' period on stored prepared readings and publish it as a version."""
    if version in published_versions(prepared.sparkSession, path):
        return False
    levels = levels_of(prepared_in_period(prepared, settings.period), reports_in_period(raw_reports, settings.period), settings)
    return publish_version(stack_levels(levels, settings), path, version, IMPACT_PARTITIONS)
