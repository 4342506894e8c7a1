"""The null-spreading left join against a brute-force join of small rows built here."""

import pytest

from pyspark.sql import functions as F

from starmart.operators.joins import left_join_spreading_nulls


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_matches_brute_force_with_null_keys(spark, key_type):
    cast = (lambda v: v) if key_type == "bigint" else (lambda v: None if v is None else f"k{v}")
    # Made-up facts: repeated keys, null keys, a null measure and a key with no partner.
    facts = [(1, cast(1), 5), (2, cast(1), 50), (3, None, 7), (4, None, 7), (5, cast(2), None),
             (6, cast(3), 1)]
    others = [(cast(1), 0, 10, "low"), (cast(1), 10, 100, "high"), (cast(2), 0, 100, "any")]
    left = spark.createDataFrame(facts, f"id bigint, k {key_type}, v int")
    right = spark.createDataFrame(others, f"rk {key_type}, lo int, hi int, label string")
    out = left_join_spreading_nulls(left, right, "k", "rk",
                                    (F.col("v") >= F.col("lo")) & (F.col("v") < F.col("hi")))
    assert out.columns == ["id", "k", "v", "rk", "lo", "hi", "label"]
    got = sorted((r.id, r.label) for r in out.collect())
    want = []
    for fid, k, v in facts:
        hits = [lab for rk, lo, hi, lab in others
                if k is not None and rk == k and v is not None and lo <= v < hi]
        want += [(fid, h) for h in hits] or [(fid, None)]
    assert got == sorted(want)


def test_columns_nobody_reads_stay_out_of_the_join(spark, capsys):
    left = spark.range(9).selectExpr("id", "nullif(id, 3) AS k", "repeat('x', 9) || id AS unread")
    right = spark.range(5).withColumnRenamed("id", "rk")
    left_join_spreading_nulls(left, right, "k", "rk", spread_by=["id"]).select("id", "rk").explain()
    assert "unread" not in capsys.readouterr().out
