"""Source row changes: append, update and delete on small tables built here."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.sources.changes import append_rows, delete_where, update_where


def _customers(spark):
    # Made-up customers for the test, one with a null city.
    return spark.createDataFrame(
        [(1, "Oslo", dt.datetime(2026, 1, 1)), (2, None, dt.datetime(2026, 1, 1)),
         (3, "Lima", dt.datetime(2026, 1, 1))],
        "customer_id bigint, city string, _loaded_at timestamp_ntz")


def test_append_keeps_repeats_and_matches_by_name(spark, tmp_path):
    t = _customers(spark)
    batch = spark.createDataFrame([(dt.datetime(2026, 1, 2), "Oslo", 1)],
                                  "_loaded_at timestamp_ntz, city string, customer_id int")
    out = append_rows(t, batch)
    assert out.count() == 4 and out.schema == t.schema
    loc = str(tmp_path / "landed")
    t.write.parquet(loc)
    stored = append_rows(t, batch, loc)
    assert stored.count() == 4
    assert stored.filter(F.col("customer_id") == 1).count() == 2


def test_update_and_delete_leave_null_conditions_alone(spark):
    t = _customers(spark)
    later = dt.datetime(2026, 2, 1)
    up = update_where(t, F.col("city") == "Oslo", {"city": "Bergen", "_loaded_at": later})
    rows = {r.customer_id: r for r in up.collect()}
    assert rows[1].city == "Bergen" and rows[1]._loaded_at == later
    assert rows[2].city is None and rows[2]._loaded_at == dt.datetime(2026, 1, 1)
    assert rows[3].city == "Lima"
    kept = delete_where(t, "city = 'Lima'")
    assert sorted(r.customer_id for r in kept.collect()) == [1, 2]
