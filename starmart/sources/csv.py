"""Typed loading of landed comma-separated files, with a rejects output.

Each text line is parsed with the declared column order (never an inferred
schema): double quotes may wrap a field, spaces around an unquoted field are
removed, and an empty field or the exact tokens ``NULL`` / ``null`` are null.  A
line whose key is null or whose number or timestamp cannot be read goes to the
rejects output with its text and a reason; every other line becomes one typed row
(repeated lines stay repeated).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKENS = ("", "NULL", "null")


def parse_landed_csv(spark: SparkSession, path: str, schema: T.StructType,
                     key_cols) -> tuple[DataFrame, DataFrame]:
    """(rows typed by ``schema``, rejects with ``line`` and ``reason``) for the files at ``path``."""
    keys = [key_cols] if isinstance(key_cols, str) else list(key_cols)
    names = schema.fieldNames()
    header = ",".join(names)
    text_schema = ", ".join(f"`{n}` string" for n in names)
    opts = {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true",
            "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "",
            "mode": "PERMISSIVE"}
    # As a generator's output the fields are parsed once a line; filters on a plain column
    # would be pushed below it and parse the line again for every field they mention.
    lines = (spark.read.text(path).withColumnRenamed("value", "line")
             .filter(F.trim("line") != header)
             .select("line", F.explode(F.array(F.from_csv("line", text_schema, opts))).alias("_f")))
    fields = []
    for f in schema.fields:
        raw = F.col(f"_f.{f.name}")
        fields.append(F.when(raw.isNull() | raw.isin(*NULL_TOKENS), F.lit(None)).otherwise(raw)
                      .alias(f"_raw_{f.name}"))
    parsed = lines.select("line", *fields)
    typed = [F.col(f"_raw_{f.name}").try_cast(f.dataType).alias(f.name) for f in schema.fields]
    parsed = parsed.select("line", *[F.col(f"_raw_{n}") for n in names], *typed)
    reasons = [F.when(F.col(k).isNull() & F.col(f"_raw_{k}").isNull(), F.lit(f"null key {k}"))
               for k in keys]
    reasons += [F.when(F.col(f"_raw_{n}").isNotNull() & F.col(n).isNull(),
                       F.lit(f"unreadable {n}")) for n in names]
    faulty = reduce(Column.__or__, [reason.isNotNull() for reason in reasons])
    rows = parsed.filter(~faulty).select(*names)
    rejects = parsed.filter(faulty).select("line", F.concat_ws("; ", *reasons).alias("reason"))
    return rows, rejects


def load_landed_csv(spark: SparkSession, path: str, schema: T.StructType, key_cols,
                    target: str | None = None, rejects_target: str | None = None):
    """Parse the landed files and, when targets are given, write the raw table and
    the rejects; returns (rows, rejects), read back from storage when written."""
    rows, rejects = parse_landed_csv(spark, path, schema, key_cols)
    if target:
        rows.write.mode("append").parquet(target)
        rows = spark.read.schema(schema).parquet(target)
    if rejects_target:
        rejects.write.mode("append").parquet(rejects_target)
        rejects = spark.read.parquet(rejects_target)
    return rows, rejects
