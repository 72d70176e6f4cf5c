"""Landed API pages -> records -> raw rows.

A landed page is one row ``(page_uid, endpoint, page, fetched_at, http_status,
body)``. Its body is an envelope object whose key (``flights``,
``aircraftTypes``, ``airlines`` or ``destinations``) holds the records.

Bodies are parsed once per page into Spark's ``VARIANT`` type on the
executors. The envelope array is exploded into one row per record, and each
record field is bound to the raw schema by its JSON type: a value of the wrong
type (text in an integer field, an object in a text field, ...) becomes NULL
for that field only and the record is kept; undeclared keys are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway.schemas import ENDPOINTS, FLIGHTS_SCHEMA, is_object_text

_INTEGER_TAGS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _json_type(value: Column) -> Column:
    """Type tag of a variant (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID`` for
    JSON null); NULL when the value is absent."""
    return F.schema_of_variant(value)


def _member(variant: Column, name: str) -> Column:
    return F.variant_get(variant, f"$.{name}", "variant")


def envelope_array(endpoint: Column, body_variant: Column) -> Column:
    """The record array under the endpoint's envelope key; NULL if absent or not an array."""
    expr = None
    for name, (key, _, _) in ENDPOINTS.items():
        arr = F.try_variant_get(body_variant, f"$.{key}", "array<variant>")
        expr = (F.when if expr is None else expr.when)(endpoint == F.lit(name), arr)
    return expr


def spread_pages(pages: DataFrame) -> DataFrame:
    """Deal pages over all cores: reading a body takes long for its size, and one file can hold thousands."""
    return pages.repartition(2 * pages.sparkSession.sparkContext.defaultParallelism, "page_uid")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``_body`` (variant, NULL when not JSON) and ``_records`` (the envelope array)."""
    # Read as a list of the body and an end mark, so that a body with anything after its object is no JSON either.
    whole = F.try_variant_get(F.col("_held"), "$[1]", "string") == F.lit("end")
    return pages.withColumn("_held", F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"end"]')))).withColumn(
        "_body", F.when(whole, F.variant_get(F.col("_held"), "$[0]", "variant"))).drop("_held").withColumn(
        "_records",
        F.when(
            (F.col("http_status") == F.lit(200)) & F.startswith(_json_type(F.col("_body")), F.lit("OBJECT")),
            envelope_array(F.col("endpoint"), F.col("_body")),
        ),
    )


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of every usable page: page_uid, endpoint, position, ``_record`` (variant)."""
    parsed = parsed_pages(pages).filter(F.col("_records").isNotNull())
    return parsed.select(
        "page_uid", "endpoint", F.posexplode(F.col("_records")).alias("position", "_record")
    ).withColumn("position", F.col("position").cast("int"))


def envelope_unwrap(pages: DataFrame) -> DataFrame:
    """Records of usable pages as JSON text, keyed by page_uid and position."""
    return page_records(pages).select("page_uid", "endpoint", "position", F.to_json("_record").alias("record"))


def bind_field(record: Column, field: T.StructField) -> Column:
    """Bind one JSON member to its raw type; a mismatched JSON type gives NULL."""
    value = _member(record, field.name)
    tag = _json_type(value)
    dt = field.dataType
    if isinstance(dt, T.MapType):
        bound = F.when(F.startswith(tag, F.lit("OBJECT")), F.try_variant_get(value, "$", "map<string,string>"))
    elif is_object_text(field):
        bound = F.when(F.startswith(tag, F.lit("OBJECT")), F.to_json(value))
    elif isinstance(dt, T.IntegerType):
        bound = F.when(tag.isin(*_INTEGER_TAGS), F.try_variant_get(value, "$", "int"))
    elif isinstance(dt, T.BooleanType):
        bound = F.when(tag == F.lit("BOOLEAN"), F.try_variant_get(value, "$", "boolean"))
    else:
        bound = F.when(tag == F.lit("STRING"), F.try_variant_get(value, "$", "string"))
    return bound.alias(field.name)


def bind_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``_record`` variants to ``schema``; keeps page_uid and position first."""
    return records.select("page_uid", "position", *[bind_field(F.col("_record"), f) for f in schema.fields])


def ingest_endpoint(pages: DataFrame, endpoint: str) -> DataFrame:
    """Raw rows of one endpoint's usable pages, with page_uid and position."""
    _, schema, _ = ENDPOINTS[endpoint]
    records = page_records(pages.filter(F.col("endpoint") == F.lit(endpoint)))
    return bind_records(records, schema)


def record_type_violations(pages: DataFrame) -> DataFrame:
    """Flight record fields whose JSON value does not fit the raw schema, and records lacking an id."""
    records = page_records(pages.filter(F.col("endpoint") == F.lit("flights")))
    checks = []
    for field in FLIGHTS_SCHEMA.fields:
        value = _member(F.col("_record"), field.name)
        tag = _json_type(value)
        dt = field.dataType
        if isinstance(dt, T.MapType) or is_object_text(field):
            fits = F.startswith(tag, F.lit("OBJECT"))
        elif isinstance(dt, T.IntegerType):
            fits = tag.isin(*_INTEGER_TAGS)
        elif isinstance(dt, T.BooleanType):
            fits = tag == F.lit("BOOLEAN")
        else:
            fits = tag == F.lit("STRING")
        wrong = tag.isNotNull() & (tag != F.lit("VOID")) & ~fits
        checks.append(F.when(wrong, F.struct(
            F.lit(field.name).alias("field"), F.lit("wrong_type").alias("issue"), F.to_json(value).alias("value")
        )))
    id_tag = _json_type(_member(F.col("_record"), "id"))
    checks.append(F.when(id_tag.isNull() | (id_tag == F.lit("VOID")), F.struct(
        F.lit("id").alias("field"), F.lit("missing_id").alias("issue"), F.lit(None).cast("string").alias("value")
    )))
    return records.select("page_uid", "position", F.inline(F.array_compact(F.array(*checks))))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Per page: endpoint, status, its number of records, and the first reason why it has none (else NULL)."""
    parsed = parsed_pages(pages)
    status_ok = F.coalesce(F.col("http_status") == F.lit(200), F.lit(False))
    is_object = F.coalesce(F.startswith(_json_type(F.col("_body")), F.lit("OBJECT")), F.lit(False))
    reason = (
        F.when(~status_ok, F.lit("http_error"))
        .when(F.col("body").isNull() | F.col("body").rlike(r"^\s*$"), F.lit("no_body"))
        .when(~is_object, F.lit("bad_json"))
        .when(F.col("_records").isNull(), F.lit("missing_key"))
        .when(F.size(F.col("_records")) == 0, F.lit("empty"))
    )
    records = F.greatest(F.coalesce(F.size("_records"), F.lit(0)), F.lit(0)).alias("records")
    return parsed.select("page_uid", "endpoint", "http_status", records, reason.alias("reason"))


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Pages that yield no records, with the first reason that applies."""
    return page_outcomes(pages).filter(F.col("reason").isNotNull()).select("page_uid", "endpoint", "http_status", "reason")


def duplicate_pages(pages: DataFrame) -> DataFrame:
    """Groups of pages landed more than once with identical endpoint, page, status and body."""
    keyed = pages.withColumn("_body_hash", F.xxhash64("body"))
    groups = keyed.groupBy("endpoint", "page", "http_status", "_body_hash", "body").agg(
        F.min("page_uid").alias("first_page_uid"),
        F.count(F.lit(1)).alias("copies"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return groups.filter(F.col("copies") > 1).select(
        "first_page_uid", "endpoint", "page", "copies", "first_fetched_at", "last_fetched_at"
    )
