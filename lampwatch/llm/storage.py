"""Intermediate tables written to the shared work folder, so lost executors cost no rework."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and return the written copy."""
    path = f"{folder}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
