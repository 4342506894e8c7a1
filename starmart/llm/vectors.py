"""Near-duplicate vectors: p-stable hashing and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.storage import stored
from starmart.llm.words import mixed

LEAST_COSINE = 0.95
# Probability that two vectors at the least cosine share a bucket in some table; more similar
# ones do so more surely.
RECALL = 0.998
WIDTH = 2.0


def same_cell(cosine: float, width: float) -> float:
    """Probability that one quantised Gaussian projection puts two unit vectors into the same cell."""
    r = width / sqrt(2 - 2 * cosine)
    return erf(r / sqrt(2)) - sqrt(2 / pi) / r * (1 - exp(-r * r / 2))


def search_size(count: int, least: float, width: float, recall: float) -> tuple[int, int]:
    """Tables, and projections per table, for ``count`` vectors.

    A bucket takes as many projections as leave a vector about one unrelated (orthogonal) one to
    meet in each table, so candidates do not grow with the square of the input.
    """
    projections = max(1, ceil(log(max(count, 2)) / -log(same_cell(0.0, width))))
    # Vectors of equal direction are one class already, so the least cosine can stay under 1.
    found = same_cell(min(least, 1 - 1e-9), width) ** projections
    return max(1, ceil(log(1 - recall) / log(1 - found))), projections


def unit(values: list[list[float | None] | None]) -> list[np.ndarray | None]:
    """Vectors of length 1 in double precision; None where there is no direction."""
    out = []
    for v in values:
        x = np.array([np.nan] if v is None or not len(v) else v, np.float64)
        top = np.abs(x).max()
        out.append(x / top / np.linalg.norm(x / top) if np.isfinite(top) and top > 0 else None)
    return out


def bucket_keys(vectors: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """One bucket per vector and table: quantised Gaussian projections, hashed together."""
    rng = np.random.default_rng(seed)
    lines = rng.normal(size=(tables * projections, vectors.shape[1]))
    cells = np.floor((vectors @ lines.T + rng.uniform(0, width, len(lines))) / width).astype(np.int64)
    keys = np.zeros((len(vectors), tables), np.uint64)
    for i in range(projections):
        keys = mixed(keys + cells[:, i::projections][:, :tables].astype(np.uint64) + np.uint64(i + 1))
    return keys.view(np.int64)


def vector_links(vectors: DataFrame, least: float = LEAST_COSINE, recall: float = RECALL,
                 width: float = WIDTH, seed: int = 0) -> DataFrame:
    """``a``, ``b`` of different classes of ``vectors`` (``name``, ``unit``) whose cosine is ``least`` or more."""
    tables, projections = search_size(vectors.count(), least, width, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1024) for at in range(0, whole.num_rows, 1024)):
                raw = batch.column("unit").to_pylist()
                # Vectors of different lengths have no cosine and never share a bucket.
                keys = np.zeros((len(raw), tables), np.int64)
                for size in {len(r) for r in raw}:
                    rows = [i for i, r in enumerate(raw) if len(r) == size]
                    keys[rows] = bucket_keys(np.stack([np.frombuffer(raw[i]) for i in rows]), tables, projections,
                                             width, seed + size)
                names = batch.column("name").take(pa.array(np.repeat(np.arange(len(raw)), tables)))
                yield pa.RecordBatch.from_arrays([names, pa.array(np.tile(np.arange(tables, dtype=np.int32), len(raw))),
                                                  pa.array(keys.ravel())], ["name", "tab", "key"])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c).to_pylist() for c in ("unit_a", "unit_b"))
            hit = [len(x) == len(y) and float(np.frombuffer(x) @ np.frombuffer(y)) >= least for x, y in zip(left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(hit, pa.bool_()))

    keys = stored(vectors.mapInArrow(hashed, "name long, tab int, key long"), "buckets")
    pairs = (keys.withColumnRenamed("name", "a").join(keys.withColumnRenamed("name", "b"), ["tab", "key"])
             .where("a < b").select("a", "b").distinct())
    side = lambda n: vectors.select(F.col("name").alias(n), F.col("unit").alias(f"unit_{n}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(close, "a long, b long")


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, **search) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors`` (``vec_id``, ``embedding``).

    Equal directions form a class that is searched once, and links are counted with
    the size of both classes, so a crowd of copies costs no pairs.  Vectors that are null,
    empty, zero, or hold a null or non-finite number link with nothing.
    """
    def directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [None if u is None else u.tobytes() for u in unit(batch.column("embedding").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(units, pa.binary())], ["vec_id", "unit"])

    rows = stored(vectors.select(F.col("vec_id").cast("long"), "embedding")
                  .mapInArrow(directions, "vec_id long, unit binary")
                  .withColumn("row", F.monotonically_increasing_id()), "directions")
    classes = stored(rows.where("unit is not null").groupBy("unit")
                     .agg(F.min("row").alias("name"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id")), "classes")
    links = stored(vector_links(classes.select("name", "unit"), least, **search), "pairs")
    sizes = classes.select(F.col("name").alias("b"), "copies")
    others = (links.union(links.select("b", "a")).join(sizes, "b").groupBy(F.col("a").alias("name"))
              .agg(F.sum("copies").alias("others")))
    grouped = (classes.join(others, "name", "left")
               .join(components(links).withColumnRenamed("node", "name"), "name", "left")
               .withColumn("component", F.coalesce("component", "name")))
    named = grouped.groupBy("component").agg(F.min("least_id").alias("component_id")).join(grouped, "component").select(
        "unit", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    return (rows.join(named, "unit", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
