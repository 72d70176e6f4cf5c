"""Queries see what has landed when they run, whether a table is a file or a folder of files."""

import os
import shutil

from runway.functions.text import list_text, object_text
from runway.plans import reports


def landed(data_dir, scratch_dir):
    """A copy of the smallest tables with flights and feed pages as folders."""
    for name in os.listdir(f"{data_dir}/sf0.001"):
        if name.startswith(("flights.", "feed_pages.", "airlines.", "aircraft_types.", "destinations.")):
            target = f"{scratch_dir}/{name}"
            if name.startswith(("flights.", "feed_pages.")):
                os.mkdir(target)
                target += "/part-0.parquet"
            shutil.copyfile(f"{data_dir}/sf0.001/{name}", target)
    return scratch_dir


def test_new_files_are_seen_in_the_same_session(spark, data_dir, scratch_dir):
    folder = landed(data_dir, scratch_dir)
    before = reports.flights_curated(spark, folder).count()
    spark.read.parquet(f"{folder}/flights.parquet").selectExpr(
        "* EXCEPT (scheduleDate)", "'2031-01-01' AS scheduleDate").coalesce(1).write.parquet(f"{scratch_dir}/later")
    part = next(f for f in os.listdir(f"{scratch_dir}/later") if f.endswith(".parquet"))
    shutil.copyfile(f"{scratch_dir}/later/{part}", f"{folder}/flights.parquet/part-1.parquet")
    curated = reports.flights_curated(spark, folder)
    assert curated.count() == 2 * before
    assert curated.where("no_flights_in_airport IS NULL AND traffic_hour IS NOT NULL").count() == 0
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_streaming_reads_a_folder_table(spark, data_dir, scratch_dir):
    folder = landed(data_dir, scratch_dir)
    streamed = reports.streaming_page_ingest(spark, folder).count()
    assert streamed == reports.ingest_flights(spark, f"{data_dir}/sf0.001").count() > 0
    assert streamed == reports.streaming_page_ingest(spark, f"{data_dir}/sf0.001").count()


def test_text_after_a_value_is_unreadable(spark):
    # Deliberately malformed texts, made up for the test.
    texts = ['["A","B"]', "['A']", '["A"] x', "[]", None, "{'a': 'x', 'b': 'z'}", "{'a': 'x'} y"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select(list_text(rows.t).alias("l"), object_text(rows.t, ("a",)).alias("o")).collect()
    assert [r.l for r in found[:5]] == [["A", "B"], ["A"], None, [], None]
    assert [r.o and r.o.a for r in found[5:]] == ["x", None]
