"""Streaming page ingestion and enrichment: exactly once across restarts."""

import glob
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from runway.operators.enrich import enrich_flights
from runway.sources import pages as PG
from runway.streaming import pages as STREAM


def comparable(df):
    """Maps as sorted entry lists, so set operations can compare rows."""
    return df.select(*[F.to_json(F.array_sort(F.map_entries(f.name))).alias(f.name)
                       if f.dataType.typeName() == "map" else F.col(f.name) for f in df.schema.fields])


def land(pages, folder, lo, hi, name):
    pages.filter((F.col("_n") >= lo) & (F.col("_n") < hi)).drop("_n").coalesce(1).write.parquet(f"{folder}/{name}")


def test_restart_appends_each_page_once(spark, data_dir, scratch_dir):
    pages = spark.read.parquet(f"{data_dir}/odd/feed_pages.parquet")
    numbered = pages.withColumn("_n", F.row_number().over(Window.orderBy("page_uid")))
    total = pages.count()
    landing = f"{scratch_dir}/landing"
    # Pages land as separate files over time.
    land(numbered, f"{scratch_dir}/stage", 0, total // 2, "a")
    land(numbered, f"{scratch_dir}/stage", total // 2, total + 1, "b")
    os.makedirs(landing)
    first = glob.glob(f"{scratch_dir}/stage/a/*.parquet")[0]
    second = glob.glob(f"{scratch_dir}/stage/b/*.parquet")[0]
    shutil.copy(first, f"{landing}/pages-1.parquet")
    layout = STREAM.StreamLayout(f"{scratch_dir}/stream")
    STREAM.run_to_completion(STREAM.start_page_ingest(spark, landing, layout, max_files_per_trigger=1))
    STREAM.run_to_completion([STREAM.start_enrichment(spark, landing, layout)])
    shutil.copy(second, f"{landing}/pages-2.parquet")
    for _ in range(2):  # the second run finds nothing new
        STREAM.run_to_completion(STREAM.start_page_ingest(spark, landing, layout, max_files_per_trigger=1))
        STREAM.run_to_completion([STREAM.start_enrichment(spark, landing, layout)])
    streamed = STREAM.read_sink(spark, layout, "raw_flights")
    batch = PG.ingest_endpoint(pages, "flights")
    cols = batch.columns
    assert streamed.count() == batch.count()
    assert comparable(streamed.select(*cols)).exceptAll(comparable(batch)).count() == 0
    enriched = STREAM.read_sink(spark, layout, "enriched_flights")
    expected = enrich_flights(batch.drop("page_uid", "position"))
    assert enriched.count() == expected.count()
    assert enriched.select(*expected.columns).exceptAll(expected).count() == 0
    quarantined = STREAM.read_sink(spark, layout, "raw_page_quarantine").count()
    assert quarantined == PG.page_quarantine(pages).count()
