"""Generated inputs checked against plain-Python statements of the rules.

Each test draws a batch of values with Hypothesis and checks them in one
Spark job.
"""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runway.functions.text import list_text
from runway.functions.timestamps import to_minute_text

VALID = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?$")


def expected_minute(text):
    """The timestamp rule in plain Python: valid text -> UTC minute text, else None."""
    m = VALID.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, _, off = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0))
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        local -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return local.strftime("%Y-%m-%d %H:%M")


def timestamp_texts():
    moments = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 12, 31))
    offsets = st.sampled_from(["", "Z", "+01:00", "+02:00", "-05:30", "+14:00"])
    seps = st.sampled_from(["T", " "])
    seconds = st.sampled_from(["", ":SS", ":SS.fff"])

    def render(m, off, sep, sec):
        text = m.strftime(f"%Y-%m-%d{sep}%H:%M")
        if sec:
            text += m.strftime(":%S") + (f".{m.microsecond // 1000:03d}" if "fff" in sec else "")
        return text + off

    valid = st.builds(render, moments, offsets, seps, seconds)
    broken = st.sampled_from(["", "TBA", "01/04/2026 00:22", "0000-00-00T00:00:00.000+00:00", "2026-02-30T10:00",
                              "2026-13-01T10:00", "2026-03-05T24:00", "2026-03-05", "2026-03-05T10:15+0100"])
    return st.lists(st.one_of(valid, broken), min_size=50, max_size=120)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=timestamp_texts())
def test_minute_text_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_minute_text(F.col("t"))).collect()]
    assert got == [expected_minute(t) for t in texts]


def list_texts():
    token = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", min_size=1, max_size=4)
    items = st.lists(token, max_size=6)
    as_json = items.map(json.dumps)
    as_single = items.map(lambda xs: "[" + ", ".join(f"'{x}'" for x in xs) + "]")
    broken = st.sampled_from(["[", "['A'", "A, B", "{}", '"A"', "None", ""])
    return st.lists(st.one_of(as_json, as_single, broken), min_size=30, max_size=80)


def expected_list(text):
    for candidate in (text, text.replace("'", '"')):
        try:
            value = json.loads(candidate)
        except ValueError:
            continue
        return [str(v) for v in value] if isinstance(value, list) else None
    return None


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=list_texts())
def test_list_text_matches_json(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(list_text(F.col("t"))).collect()]
    assert got == [expected_list(t) for t in texts]


def expected_binding(record, field, kind):
    """The binding rule in plain Python: the JSON value when its type fits, else None."""
    if field not in record:
        return None
    v = record[field]
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None
    if kind == "bool":
        return v if isinstance(v, bool) else None
    if kind == "object":
        return v if isinstance(v, dict) else None
    return v if isinstance(v, str) else None


def json_values():
    scalars = st.one_of(st.none(), st.booleans(), st.integers(-2**40, 2**40), st.floats(allow_nan=False, allow_infinity=False),
                        st.text(max_size=5))
    return st.one_of(scalars, st.lists(st.text(max_size=3), max_size=3),
                     st.dictionaries(st.sampled_from(["iataMain", "iataSub"]), st.text(max_size=3), max_size=2))


FIELDS = {"flightName": "string", "flightNumber": "int", "isOperationalFlight": "bool", "aircraftType": "object",
          "terminal": "int", "id": "string"}


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=st.lists(st.dictionaries(st.sampled_from(sorted(FIELDS)), json_values(), max_size=6), min_size=20, max_size=60))
def test_binding_follows_json_types(spark, records):
    import datetime as dt2
    from runway.schemas import FEED_PAGES_SCHEMA
    from runway.sources import pages as PG
    body = json.dumps({"flights": records})
    pages = spark.createDataFrame([(1, "flights", 0, dt2.datetime(2024, 1, 2), 200, body)], FEED_PAGES_SCHEMA)
    rows = sorted(PG.ingest_endpoint(pages, "flights").collect(), key=lambda r: r["position"])
    assert len(rows) == len(records)
    for rec, row in zip(records, rows):
        for field, kind in FIELDS.items():
            want = expected_binding(rec, field, kind)
            got = row[field]
            if kind == "object":
                got = json.loads(got) if got is not None else None
            assert got == want, (field, rec.get(field), row[field])
