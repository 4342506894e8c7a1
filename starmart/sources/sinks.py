"""Writers: full replacement of published tables, audit tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, target: str, partition_by=None) -> None:
    """Replace a published table in full (all partitions) at ``target``."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(target)


def store_failures(failures: DataFrame, location: str) -> DataFrame:
    """Write a check's failing rows to an audit table, replacing the previous run's.

    Returns the audit table read back; an empty result leaves an empty table with
    the check's columns.
    """
    failures.write.mode("overwrite").parquet(location)
    return failures.sparkSession.read.schema(failures.schema).parquet(location)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def read_table_at(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location)
