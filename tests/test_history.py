"""Dimension history from polls that land late and out of order, late flight alerts after restarts, and the saved model."""

import json
import os
import shutil

import pytest

from runway.plans import modelling, reports
from runway.plans.history import refresh_dimension_history
from runway.plans.reports import fresh_lake
from runway.schemas import FEED_PAGES_SCHEMA
from runway.session import read_table
from runway.streaming.alerts import late_flights, watch_late_flights
from runway.streaming.pages import StreamLayout


def test_late_polls_give_the_same_history(spark, data_dir):
    polls = read_table(spark, f"{data_dir}/sf0.001", "dimension_polls")
    whole = refresh_dimension_history(spark, fresh_lake(spark, "whole"), polls).collect()
    lake = fresh_lake(spark, "parts")
    for part in (2, 0, 0, 1):
        found = refresh_dimension_history(spark, lake, polls.where(f"pmod(hash(record_uid), 3) = {part}"))
    assert sorted(map(str, found.collect())) == sorted(map(str, whole))


def test_alerts_do_not_depend_on_batches_or_restarts(spark, data_dir, scratch_dir):
    pages = read_table(spark, f"{data_dir}/odd", "feed_pages")
    landing, layout, lake = f"{scratch_dir}/landing", StreamLayout(f"{scratch_dir}/stream"), fresh_lake(spark, "alerts")
    os.makedirs(landing)
    for part in (1, 0, 2):
        pages.where(f"page_uid % 3 = {part}").coalesce(1).write.parquet(f"{scratch_dir}/part{part}")
        name = next(f for f in os.listdir(f"{scratch_dir}/part{part}") if f.endswith(".parquet"))
        shutil.copyfile(f"{scratch_dir}/part{part}/{name}", f"{landing}/{part}.parquet")
        shutil.copyfile(f"{scratch_dir}/part{part}/{name}", f"{landing}/{part}-again.parquet")
        found = watch_late_flights(spark, landing, layout, lake, max_files_per_trigger=1)
    assert sorted(found.collect()) == sorted(late_flights(pages).collect()) != []


def test_alerts_read_a_table_of_many_files(spark, scratch_dir):
    # A page made up for the test: one flight that lands an hour late.
    flight = {"id": "7", "flightDirection": "A", "lastUpdatedAt": "2026-03-02T10:00:00Z", "scheduleDateTime": "2026-03-02T09:00:00Z",
              "actualLandingTime": "2026-03-02T10:00:00Z"}
    pages = spark.createDataFrame([(1, "flights", 0, None, 200, json.dumps({"flights": [flight]})), (2, "airlines", 0, None, 429, None)], FEED_PAGES_SCHEMA)
    pages.repartition(2).write.parquet(f"{scratch_dir}/tables/feed_pages.parquet")
    assert [(r.id, r.delay_minutes) for r in reports.late_flight_alerts(spark, f"{scratch_dir}/tables").collect()] == [("7", 60)]
    os.makedirs(f"{scratch_dir}/nothing-landed")
    found = watch_late_flights(spark, f"{scratch_dir}/nothing-landed", StreamLayout(f"{scratch_dir}/stream"), fresh_lake(spark, "no-alerts"))
    assert found.columns == ["id", "late_since", "delay_minutes"] and found.count() == 0


@pytest.mark.parametrize("report", ["score_all", "predict_new_flights"])
def test_flight_history_is_cleaned_once(spark, data_dir, monkeypatch, report):
    clean, calls = reports.enriched_flights, []
    monkeypatch.setattr(reports, "enriched_flights", lambda *a, **k: calls.append(1) or clean(*a, **k))
    getattr(reports, report)(spark, f"{data_dir}/sf0.001")
    assert len(calls) == 1


def test_saved_model_scores_new_records(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = reports.predict_new_flights(spark, folder)
    assert found.columns == ["page_uid", "position", "id", "probability", "prediction"]
    assert found.count() == reports.ingest_flights(spark, folder).count()
    assert found.where("NOT isnan(probability) AND (probability > 0.5) <> (prediction = 1.0) OR isnan(probability) AND prediction <> 0").count() == 0
    assert modelling.NEW_PREDICTIONS in {t.name for db in spark.catalog.listDatabases("insights*") for t in spark.catalog.listTables(db.name)}
