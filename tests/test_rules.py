"""Column rules on small hand-built rows, including awkward values."""

from pyspark.sql import functions as F

from runway.functions import text
from runway.operators.curate import curate_flights
from runway.operators.enrich import enrich_destinations, enrich_flights
from runway.schemas import DESTINATIONS_SCHEMA, FLIGHTS_SCHEMA


def raw_rows(spark, rows):
    """Rows given as dicts of some raw fields; the rest are NULL."""
    names = FLIGHTS_SCHEMA.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, FLIGHTS_SCHEMA)


def flight(i, direction=None, states=None, stops=None, **kw):
    row = {"id": str(i), "lastUpdatedAt": f"2024-01-02T10:{i:02d}:00.000+01:00", "flightDirection": direction}
    if states is not None:
        row["publicFlightState"] = {"flightStates": states}
    if stops is not None:
        row["route"] = {"destinations": stops}
    row.update(kw)
    return row


def test_states_and_routes(spark):
    rows = [
        flight(1, "A", '["LND","ARR","LND"]', '["LPA"]'),
        flight(2, "D", '["BRD"]', '["LPA","JFK"]'),
        flight(3, "A", '["AIR"]', '["LPA"]'),
        flight(4, "A", '["CNX"]', '["LPA"]'),
        flight(5, "A", '["DIV"]', '["LPA"]'),
        flight(6, None, '["LND"]', '["LPA"]'),
        flight(7, None, '["SCH"]', '["LPA"]'),
        flight(8, "D"),
        flight(9, "A"),
        flight(10, "a", "['SCH', 'GTO']", "['LPA', 'JFK']"),
        flight(11, "A", "[LND", "not a list"),
    ]
    out = {r["id"]: r for r in enrich_flights(raw_rows(spark, rows)).collect()}
    expect = {
        "1": ("ARR, LND", "Arrival, Landed", "LPA -> AMS"),
        "2": ("BRD", "Boarding", "AMS -> LPA -> JFK"),
        "3": ("AIR", "Airborne", "AMS -> LPA"),
        "4": ("CNX", "Cancelled", "AMS -> LPA"),
        "5": ("", "", "LPA -> AMS"),
        "6": ("LND", "Landed", "LPA -> AMS"),
        "7": ("SCH", "Scheduled", "AMS -> LPA"),
        "8": ("", "", "AMS -> "),
        "9": ("", "", " -> AMS"),
        "10": ("SCH", "Scheduled", "AMS -> LPA -> JFK"),
        "11": ("", "", " -> AMS"),
    }
    for i, (codes, labels, route) in expect.items():
        r = out[i]
        assert (r["PublicFlightStates_abbrev"], r["PublicFlightStates_exp"], r["destination_route"]) == (codes, labels, route), i


def test_belts_eu_visa_aircraft_schedule(spark):
    rows = [
        flight(1, baggageClaim={"belts": '["4","5"]'}, route={"eu": "S", "visa": "true"},
               aircraftType='{"iataMain": "73H", "iataSub": "738"}', scheduleTime="10:05:59"),
        flight(2, baggageClaim={"belts": "[]"}, route={"visa": "True"},
               aircraftType="{'iataMain': 'X', 'iataSub': None}", scheduleTime="10:05"),
        flight(3, baggageClaim={"other": "x"}, route={"eu": "X"}, aircraftType="None", scheduleTime="24:00:00"),
        flight(4, baggageClaim={"belts": "['17']"}, aircraftType="{'iataMain': 'Y', 'iataSub': 'Z'}"),
    ]
    out = {r["id"]: r for r in enrich_flights(raw_rows(spark, rows)).collect()}
    assert out["1"]["baggageClaim"] == "Belt 4, 5"
    assert out["2"]["baggageClaim"] == "Belt "
    assert out["3"]["baggageClaim"] is None
    assert out["4"]["baggageClaim"] == "Belt 17"
    assert [out[i]["IsIn_EU"] for i in "1234"] == [
        "In EU, Schengen area", "Unknown EU or Schengen status", "Unknown EU or Schengen status",
        "Unknown EU or Schengen status"]
    assert [out[i]["Visa_Required"] for i in "1234"] == [True, False, None, None]
    assert (out["1"]["iataMain"], out["1"]["iataSub"]) == ("73H", "738")
    assert (out["2"]["iataMain"], out["2"]["iataSub"]) == (None, None)
    assert (out["3"]["iataMain"], out["4"]["iataSub"]) == (None, "Z")
    assert [out[i]["scheduleTime"] for i in "123"] == ["10:05", None, None]


def test_timestamps(spark):
    texts = {
        "1": "2026-03-05T10:15:59.900+01:00", "2": "2026-03-06 11:03:18", "3": "01/04/2026 00:22",
        "4": "0000-00-00T00:00:00.000+00:00", "5": "TBA", "6": "", "7": "2026-03-05T10:15Z",
        "8": "2026-02-30T10:00:00", "9": "2026-03-05",
    }
    rows = [flight(int(i), scheduleDateTime=t) for i, t in texts.items()]
    out = {r["id"]: r["scheduleDateTime"] for r in enrich_flights(raw_rows(spark, rows)).collect()}
    assert out == {"1": "2026-03-05 09:15", "2": "2026-03-06 11:03", "3": None, "4": None, "5": None,
                   "6": None, "7": "2026-03-05 10:15", "8": None, "9": None}


def test_delay_and_status(spark):
    d = "2024-01-02T"
    cases = [
        # direction, actual, estimated, states, hour, delay, status
        ("A", d + "09:59:59Z", None, None, 9, -1, "Early"),
        ("A", d + "10:00:59Z", d + "10:30:00Z", None, 10, 0, "OnTime"),
        ("A", None, d + "10:01:00Z", None, 10, 1, "Delayed"),
        ("A", d + "10:39:00Z", None, None, 10, 39, "Delayed"),
        ("A", d + "10:40:00Z", None, None, 10, 40, "Late"),
        ("A", None, d + "11:00:00Z", '["CNX"]', 11, 60, "Cancelled"),
        ("D", None, None, None, 10, 0, "OnTime"),
        ("D", d + "11:30:00Z", None, None, 10, 90, "Late"),
    ]
    rows = [flight(i, c[0], c[3], scheduleDateTime=d + "10:00:00Z", actualLandingTime=c[1],
                   estimatedLandingTime=c[2], scheduleDate="2024-01-02") for i, c in enumerate(cases)]
    rows.append(flight(50, "A", actualLandingTime=d + "10:05:00Z", scheduleDate="2024-01-02"))
    rows.append(flight(51, "A", scheduleDateTime=d + "23:50:00Z", actualLandingTime="2024-01-03T00:10:00Z",
                       scheduleDate="2024-01-02"))
    out = {r["id"]: r for r in curate_flights(enrich_flights(raw_rows(spark, rows))).collect()}
    for i, c in enumerate(cases):
        r = out[str(i)]
        assert (r["traffic_hour"], r["delay_minutes"], r["flight_punctuality_status"]) == c[4:], i
    assert (out["50"]["traffic_hour"], out["50"]["delay_minutes"], out["50"]["flight_punctuality_status"]) == (10, None, "OnTime")
    assert (out["51"]["traffic_hour"], out["51"]["delay_minutes"], out["51"]["flight_punctuality_status"]) == (0, 20, "Delayed")


def test_congestion_counts(spark):
    rows = []
    for i, (hour, terminal) in enumerate([(10, 1), (10, 1), (10, 2), (10, None), (11, 1), (11, 1)]):
        rows.append(flight(i, "D", scheduleDateTime=f"2024-01-02T{hour}:00:00Z", scheduleDate="2024-01-02", terminal=terminal))
    rows.append(flight(20, "D", scheduleDate=None, terminal=None))
    out = curate_flights(enrich_flights(raw_rows(spark, rows))).collect()
    by = sorted((r["traffic_hour"] or -1, r["terminal"] or 0, r["no_flights_in_airport"], r["no_flights_in_terminal"],
                 r["congestion_index"]) for r in out)
    assert by == [(-1, 0, 1, 1, 1.0), (10, 0, 4, 1, 1.0), (10, 1, 4, 2, 1.0), (10, 1, 4, 2, 1.0), (10, 2, 4, 1, 1.0),
                  (11, 1, 2, 2, 0.5), (11, 1, 2, 2, 0.5)]


def test_destinations(spark):
    data = [(" Surinam ", " pbm", '{"dutch": " Stad ", "english": "Town"}'),
            ("surinam", "ams ", "{'dutch': 'A', 'english': None}"),
            (None, None, "None"),
            ("United Arab Emirates (the)United Arab Emirates (the)", "DXB", '{"dutch": "Dubai"}')]
    out = enrich_destinations(spark.createDataFrame(data, DESTINATIONS_SCHEMA)).collect()
    assert [tuple(r) for r in out] == [
        ("Suriname", "PBM", "Stad", "Town"),
        ("surinam", "AMS ", None, None),
        (None, None, None, None),
        ("United Arab Emirates", "DXB", "Dubai", None),
    ]


def test_enrichment_keeps_rows_and_order_independent(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/flights.parquet")
    a = curate_flights(enrich_flights(raw))
    b = curate_flights(enrich_flights(raw.repartition(7, F.rand(3))))
    assert a.count() == raw.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.filter(F.col("no_flights_in_terminal") > F.col("no_flights_in_airport")).count() == 0
    maxima = a.groupBy("scheduleDate").agg(F.max("congestion_index").alias("m"))
    assert maxima.filter(F.col("m") != 1.0).count() == 0


def test_state_transitions_across_hours(spark):
    from runway.operators.versions import state_transitions
    rows = [
        {"id": "1", "lastUpdatedAt": "2024-01-02T10:59:00Z", "publicFlightState": {"flightStates": '["SCH"]'}},
        {"id": "1", "lastUpdatedAt": "2024-01-02T11:01:00Z", "publicFlightState": {"flightStates": '["EXP"]'}},
        {"id": "1", "lastUpdatedAt": "2024-01-02T11:01:00Z", "publicFlightState": {"flightStates": '["EXP"]'}},
        {"id": "1", "lastUpdatedAt": "2024-01-02T14:00:00+01:00", "publicFlightState": {"flightStates": '["EXP"]'}},
        {"id": "1", "lastUpdatedAt": "2024-01-02T16:30:00Z", "publicFlightState": {"flightStates": '["LND","ARR"]'}},
        {"id": "1", "lastUpdatedAt": "TBA", "publicFlightState": {"flightStates": '["SCH"]'}},
        {"id": "2", "lastUpdatedAt": "2024-01-02T10:00:00Z"},
        {"id": "2", "lastUpdatedAt": "2024-01-05T10:00:00Z", "publicFlightState": {"flightStates": '["CNX"]'}},
    ]
    out = {(r["from_states"], r["to_states"]): r["transitions"] for r in state_transitions(raw_rows(spark, rows)).collect()}
    assert out == {("SCH", "EXP"): 1, ("EXP", "ARR, LND"): 1, ("", "CNX"): 1}


def test_trust_direction_option(spark):
    from runway.config import FeedRules
    rows = [flight(1, "A", '["AIR"]', '["LPA"]'), flight(2, "A", '["CNX"]', '["LPA"]'), flight(3, None, '["LND"]', '["LPA"]')]
    out = {r["id"]: r["destination_route"] for r in
           enrich_flights(raw_rows(spark, rows), FeedRules(trust_direction=True)).collect()}
    assert out == {"1": "LPA -> AMS", "2": "LPA -> AMS", "3": "AMS -> LPA"}


def test_results_do_not_depend_on_broadcasting(spark, data_dir):
    from runway.operators.dimensions import star_join
    folder = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{folder}/flights.parquet")
    dims = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("airlines", "aircraft_types", "destinations")]
    default = star_join(curate_flights(enrich_flights(raw, carry=("last_stop",)), carry=("last_stop",)), *dims)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        shuffled = star_join(curate_flights(enrich_flights(raw, carry=("last_stop",)), carry=("last_stop",)),
                             *dims)
        shuffled.collect()
        assert "SortMergeJoin" in shuffled._jdf.queryExecution().executedPlan().toString()
        assert default.count() == shuffled.count() == raw.count()
        a = default.drop("last_stop")
        b = shuffled.drop("last_stop").select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_plain_texts_read_as_the_json_reader_reads_them(spark):
    lists = ['["A"]', '["A","B-1", "C.2"]', '[""]', '["",""]', "[]", '["A",]', '["A"]\n', '["A"] x', '["A" ,"B"]', "['A']", '["a b","c,d"]', '["é"]', '["\\u0041"]', None]
    objects = ['{"x":"1","y":"B"}', '{"x": "1", "y": ""}', '{"y":"1","x":"2"}', "{'x': '1', 'y': None}", '{"x":"1"}', '{"x":"a b","y":"c"}', '{"x":"1","y":"2"}}', "None", None]
    df = spark.createDataFrame([(x,) for x in lists + objects], "t string")
    quick = df.select(text.list_text(F.col("t")), text.object_text(F.col("t"), ("x", "y"))).collect()
    assert list(map(tuple, quick)) == list(map(tuple, df.select(text._any_list(F.col("t")), text._any_object(F.col("t"), ("x", "y"))).collect()))
    assert quick[1][0] == ["A", "B-1", "C.2"] and tuple(quick[len(lists)][1]) == ("1", "B")
