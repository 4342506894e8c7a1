"""Intermediate tables on the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, as Parquet on shared storage, and return the written table.

    Cuts the lineage, so a lost executor costs a re-read and never another result of
    a non-deterministic step.  The folder is removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    folder, fs = _folder(spark, path)
    fs.deleteOnExit(folder)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(table: DataFrame) -> None:
    """Remove the folder of a table that ``stored`` wrote, once nothing reads it any more."""
    folder, fs = _folder(table.sparkSession, table.stored_at)
    fs.delete(folder, True)


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Columns ``row`` (a stable unique number) and ``doc`` (the whole input row), written once."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"),
                              F.struct("*").alias("doc")), name)


def source_key(source: Column) -> Column:
    """A never-null text that sorts like the source by code point, null last."""
    return F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source.cast("string")))
