"""Intermediate tables written once and read by several later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadpulse.session import run_dir


def written(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    The copy is shared by all executors, so a lost executor costs no
    recomputation, and later steps read only the columns that they need.
    ``options`` are those of the Parquet writer.
    """
    path = run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
