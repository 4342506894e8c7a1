"""Named metrics over a star schema, grouped by any named dimensions.

A ``SemanticModel`` names a fact, its many-to-one dimension tables, the
dimensions (columns of those tables or of the fact) and the metrics.  A request
joins only the dimension tables its dimensions need, projects only the needed
columns before the join, and aggregates once: partial aggregation runs map-side,
so hot groups are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class DimensionTable:
    """A dimension table reachable from the fact by ``fact_key == table_key``."""

    frame: DataFrame
    fact_key: str
    table_key: str


@dataclass
class Metric:
    """An aggregate (``agg``) or a metric derived from other metrics (``derive``)."""

    agg: Callable[[], Column] | None = None
    derive: Callable[[dict[str, Column]], Column] | None = None
    needs: tuple[str, ...] = ()


@dataclass
class SemanticModel:
    fact: DataFrame
    tables: dict[str, DimensionTable]
    # dimension name -> (table name or None for the fact, column)
    dimensions: dict[str, tuple[str | None, str]]
    metrics: dict[str, Metric]
    synonyms: dict[str, str] = field(default_factory=dict)

    def resolve(self, name: str) -> str:
        return self.synonyms.get(name.lower(), name.lower())


def metric_query(model: SemanticModel, metrics, by=(), where: Mapping | None = None) -> DataFrame:
    """Aggregate ``metrics`` grouped by dimensions ``by`` (names or synonyms, in any case).

    Output columns are the requested names, dimensions first.  ``where`` maps any
    dimension, requested or not, to the value it must equal or to a function from its
    column to a condition.
    """
    filters = dict(where or {})
    frame = model.fact
    needed_tables: dict[str, dict[str, str]] = {}
    for name in [*by, *filters]:
        d = model.resolve(name)
        if d not in model.dimensions:
            raise KeyError(f"unknown dimension {name!r}")
        table, col = model.dimensions[d]
        if table is None:
            frame = frame.withColumn(f"_dim_{d}", F.col(col))
        else:
            needed_tables.setdefault(table, {})[d] = col
    for table, cols in needed_tables.items():
        t = model.tables[table]
        slim = t.frame.select(F.col(t.table_key).alias(f"_key_{table}"),
                              *[F.col(c).alias(f"_dim_{d}") for d, c in cols.items()])
        frame = frame.join(slim, F.col(t.fact_key) == F.col(f"_key_{table}"), "left")
    for name, wanted in filters.items():
        column = F.col(f"_dim_{model.resolve(name)}")
        frame = frame.filter(wanted(column) if callable(wanted) else column == F.lit(wanted))
    group_cols = list(dict.fromkeys(f"_dim_{model.resolve(name)}" for name in by))
    names = [model.resolve(m) for m in metrics]
    base: dict[str, Column] = {}

    def collect(n):
        m = model.metrics[n]
        if m.agg is not None:
            base.setdefault(n, m.agg().alias(f"_met_{n}"))
        for dep in m.needs:
            collect(dep)
    for n in names:
        if n not in model.metrics:
            raise KeyError(f"unknown metric {n!r}")
        collect(n)
    agg = (frame.groupBy(*group_cols) if group_cols else frame).agg(*base.values())
    refs = {n: F.col(f"_met_{n}") for n in base}
    out = [F.col(f"_dim_{model.resolve(shown)}").alias(shown) for shown in by]
    for shown, n in zip(metrics, names):
        m = model.metrics[n]
        out.append((refs[n] if m.agg is not None else m.derive(refs)).alias(shown))
    return agg.select(*out)
