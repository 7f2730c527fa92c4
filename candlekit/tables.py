"""Reading the stored tables of one data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlekit import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; known tables are read with their declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = schemas.STORED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
