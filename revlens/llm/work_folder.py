"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def written(table: DataFrame, name: str) -> DataFrame:
    """``table`` written as Parquet to a new folder under ``spark.checkpoint.dir``, and read again."""
    spark = table.sparkSession
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        raise ValueError("Set spark.checkpoint.dir to a folder that all machines share")
    path = f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.parquet(path)
