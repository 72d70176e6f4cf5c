"""Landed pages: unwrapping, binding by JSON type, quarantine and violations.

The page bodies below are made up for the tests.
"""

import datetime as dt
import json

from runway.schemas import FEED_PAGES_SCHEMA
from runway.sources import pages as PG

RECORD = {
    "id": "1001", "flightName": "XA101", "flightNumber": 101, "airlineCode": 7, "flightDirection": "A",
    "lastUpdatedAt": "2024-01-02T10:15:00.000+01:00", "isOperationalFlight": True, "terminal": 1,
    "aircraftType": {"iataMain": "M1", "iataSub": "S6"}, "baggageClaim": {"belts": ["4", "5"]},
    "publicFlightState": {"flightStates": ["LND", "ARR"]},
    "route": {"destinations": ["LPA"], "eu": "S", "visa": False}, "gate": "D7",
}


def pages_df(spark, bodies):
    t = dt.datetime(2024, 1, 2, 10, 0)
    rows = [(i, ep, 0, t, status, body) for i, (ep, status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_PAGES_SCHEMA)


def test_binding_and_quarantine(spark):
    bad = dict(RECORD, id=None, flightNumber="12A", flightName={"x": 1}, terminal=1.5, isOperationalFlight="yes",
               route="LPA")
    pages = pages_df(spark, [
        ("flights", 200, json.dumps({"flights": [RECORD, bad]})),
        ("flights", 500, json.dumps({"message": "down"})),
        ("flights", 200, None),
        ("flights", 200, "   "),
        ("flights", 200, '{"flights": [{"id": "1"'),
        ("flights", 200, "{}"),
        ("flights", 200, '{"flights": []}'),
        ("flights", 200, '{"airlines": [{"nvls": 1}]}'),
        ("airlines", 200, json.dumps({"airlines": [{"iata": "XA", "icao": "XAA", "nvls": 7, "publicName": " X Air "}]})),
        ("destinations", 200, json.dumps({"destinations": [{"country": "Spain", "iata": "LPA", "city": "Las Palmas",
                                                              "publicName": {"dutch": "Gran Canaria", "english": "Gran Canaria"}}]})),
        ("aircrafttypes", 200, json.dumps({"aircraftTypes": [{"iataMain": "M1", "iataSub": "S6", "longDescription": 5}]})),
    ])
    flights = {r["position"]: r for r in PG.ingest_endpoint(pages, "flights").collect()}
    assert len(flights) == 2
    good = flights[0]
    assert (good["id"], good["flightNumber"], good["airlineCode"], good["isOperationalFlight"]) == ("1001", 101, 7, True)
    assert json.loads(good["aircraftType"]) == {"iataMain": "M1", "iataSub": "S6"}
    assert json.loads(good["baggageClaim"]["belts"]) == ["4", "5"]
    assert good["route"]["visa"] == "false" and good["route"]["eu"] == "S"
    b = flights[1]
    assert (b["id"], b["flightNumber"], b["flightName"], b["terminal"], b["isOperationalFlight"], b["route"]) == \
        (None, None, None, None, None, None)
    assert b["airlineCode"] == 7
    airlines = PG.ingest_endpoint(pages, "airlines").collect()
    assert [(r["iata"], r["nvls"], r["publicName"]) for r in airlines] == [("XA", 7, " X Air ")]
    dest = PG.ingest_endpoint(pages, "destinations").collect()
    assert json.loads(dest[0]["publicName"]) == {"dutch": "Gran Canaria", "english": "Gran Canaria"}
    assert "city" not in dest[0].asDict()
    types = PG.ingest_endpoint(pages, "aircrafttypes").collect()
    assert types[0]["longDescription"] is None
    reasons = {r["page_uid"]: r["reason"] for r in PG.page_quarantine(pages).collect()}
    assert reasons == {1: "http_error", 2: "no_body", 3: "no_body", 4: "bad_json", 5: "missing_key",
                       6: "empty", 7: "missing_key"}
    issues = sorted((r["field"], r["issue"], r["value"]) for r in PG.record_type_violations(pages).collect())
    assert issues == [("flightName", "wrong_type", '{"x":1}'), ("flightNumber", "wrong_type", '"12A"'),
                      ("id", "missing_id", None), ("isOperationalFlight", "wrong_type", '"yes"'),
                      ("route", "wrong_type", '"LPA"'), ("terminal", "wrong_type", "1.5")]
    unwrapped = PG.envelope_unwrap(pages).collect()
    assert sorted((r["page_uid"], r["position"]) for r in unwrapped) == [(0, 0), (0, 1), (8, 0), (9, 0), (10, 0)]
    assert json.loads([r for r in unwrapped if r["page_uid"] == 0][0]["record"]) == RECORD


def test_duplicate_pages(spark):
    body = json.dumps({"flights": [RECORD]})
    pages = pages_df(spark, [("flights", 200, body), ("flights", 200, body), ("flights", 200, body + " "),
                             ("flights", 429, None), ("flights", 429, None)])
    groups = sorted((r["first_page_uid"], r["copies"]) for r in PG.duplicate_pages(pages).collect())
    assert groups == [(0, 2), (3, 2)]
