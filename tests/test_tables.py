"""Appends that add columns and overwrites that keep old columns."""

import uuid

import pytest
from pyspark.sql import functions as F

from runway.sources.tables import Lakehouse, SchemaConflict, append_evolve, overwrite_evolve


def lake(spark, scratch_dir):
    lh = Lakehouse.fresh(scratch_dir, uuid.uuid4().hex[:8])
    lh.ensure_namespaces(spark)
    return lh


def test_append_adds_column_and_rejects_type_change(spark, scratch_dir):
    lh = lake(spark, scratch_dir)
    name = lh.table("raw", "t")
    append_evolve(spark, spark.createDataFrame([("a", "2024-01-01")], "id string, d string"), name, ("d",))
    append_evolve(spark, spark.createDataFrame([("b", "2024-01-02", "G1")], "id string, d string, gate string"), name)
    rows = sorted((r["id"], r["gate"]) for r in spark.table(name).collect())
    assert rows == [("a", None), ("b", "G1")]
    with pytest.raises(SchemaConflict):
        append_evolve(spark, spark.createDataFrame([(1, "2024-01-03")], "id int, d string"), name)
    assert spark.table(name).count() == 2


def test_overwrite_keeps_old_columns(spark, scratch_dir):
    lh = lake(spark, scratch_dir)
    name = lh.table("enriched", "d")
    spark.createDataFrame([("x", "old")], "iata string, legacy string").write.saveAsTable(name)
    overwrite_evolve(spark, spark.createDataFrame([("y", "n"), ("y", "n")], "iata string, extra string"), name)
    out = spark.table(name)
    assert out.columns == ["iata", "legacy", "extra"]
    assert sorted(tuple(r) for r in out.collect()) == [("y", None, "n"), ("y", None, "n")]


def test_overwrite_of_table_read_in_same_plan(spark, scratch_dir):
    lh = lake(spark, scratch_dir)
    name = lh.table("curated", "s")
    spark.createDataFrame([("a", 1)], "id string, n int").write.saveAsTable(name)
    from runway.sources.tables import overwrite_table
    overwrite_table(spark, spark.table(name).withColumn("n", F.col("n") + 1), name, reads_target=True)
    assert [tuple(r) for r in spark.table(name).collect()] == [("a", 2)]
