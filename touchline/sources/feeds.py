"""Archived API responses: unwrapping bodies into records, and rejects.

A response body is ``{"success", "pager", "data"}`` where ``data`` is an
array of records or a single record object.  Bodies are parsed once into
Spark's ``variant`` type (``try_parse_json``), so a broken body becomes NULL
instead of failing the job, and records are re-serialised with ``to_json``,
which keeps non-ASCII text and explicit JSON nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ARRAY = "array<variant>"
_OBJECT = "map<string,variant>"


def _parsed(feed_pages: DataFrame) -> DataFrame:
    # Behind a generator the optimizer can't copy the parser into every expression that uses its result.
    return feed_pages.withColumn("__v", F.explode(F.array(F.try_parse_json("body"))))


def _classify(v: Column) -> dict[str, Column]:
    data_array = F.try_variant_get(v, "$.data", _ARRAY)
    data_object = F.try_variant_get(v, "$.data", _OBJECT)
    root_object = F.try_variant_get(v, "$", _OBJECT).isNotNull()
    success_false = F.coalesce(
        F.to_json(F.try_variant_get(v, "$.success", "variant")) == "false", F.lit(False)
    )
    return {
        "data_array": data_array,
        "well_formed": root_object & (data_array.isNotNull() | data_object.isNotNull()),
        "success_false": success_false,
    }


def reject_reason(status_code: Column, body: Column, v: Column) -> Column:
    """Why a fetch cannot be used, or NULL when it can."""
    c = _classify(v)
    return (
        F.when(status_code.isNull() | (status_code != 200), F.lit("http_status"))
        .when(body.isNull() | (F.regexp_replace(body, r"^\s+|\s+$", "") == ""), F.lit("empty"))
        .when(~c["well_formed"], F.lit("malformed"))
        .when(c["success_false"], F.lit("api_error"))
    )


def feed_rejects(feed_pages: DataFrame) -> DataFrame:
    """Every fetch that cannot be used, with the first reason that applies."""
    parsed = _parsed(feed_pages)
    reason = reject_reason(F.col("status_code"), F.col("body"), F.col("__v"))
    return parsed.select(
        "fetch_id", "endpoint", "request", "status_code", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def _usable_records(feed_pages: DataFrame) -> DataFrame:
    """One row per record of every usable fetch, the record as a variant and the pager as text."""
    v = F.col("__v")
    usable = _parsed(feed_pages).where(reject_reason(F.col("status_code"), F.col("body"), v).isNull())
    records = F.coalesce(_classify(v)["data_array"], F.array(F.try_variant_get(v, "$.data", "variant")))
    with_pager = usable.withColumn("pager", F.to_json(F.try_variant_get(v, "$.pager", "variant")))
    return with_pager.select("fetch_id", "endpoint", "request", "fetched_at", "pager", F.posexplode(records).alias("record_index", "rec"))


def unwrap_responses(feed_pages: DataFrame) -> DataFrame:
    """One row per record of every usable fetch, with its pager.

    ``record_index`` is the array position (0 for an object ``data``);
    ``record`` and ``pager`` are JSON text.
    """
    return _usable_records(feed_pages).select(
        "fetch_id", "endpoint", "request", "fetched_at",
        F.col("record_index").cast("int").alias("record_index"),
        F.to_json("rec").alias("record"),
        "pager",
    )


def field_profile(feed_pages: DataFrame) -> DataFrame:
    """``endpoint, field, json_type, records, first_seen, last_seen``: the fields that each endpoint delivers.

    Counts the records of usable fetches that hold a field with a type, and
    when the first and last of them were fetched.  Only top-level members
    count; records that are no objects have none.
    """
    members = _usable_records(feed_pages).select("endpoint", "fetched_at", F.explode(F.try_variant_get("rec", "$", _OBJECT)).alias("field", "value"))
    # A missing member is absent from the map; a JSON null is there with the type VOID, or as a null value.
    kind = F.regexp_extract(F.coalesce(F.schema_of_variant("value"), F.lit("VOID")), "^[A-Z]+", 0)
    named = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object"}
    json_type = F.lit("number")
    for spark_name, name in named.items():
        json_type = F.when(kind == spark_name, F.lit(name)).otherwise(json_type)
    return members.select("endpoint", "field", json_type.alias("json_type"), "fetched_at").groupBy("endpoint", "field", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))


def records_of(unwrapped: DataFrame, endpoint: str, schema: StructType) -> DataFrame:
    """Records of one endpoint parsed to ``schema`` (column ``r``)."""
    return unwrapped.where(F.col("endpoint") == endpoint).withColumn(
        "r", F.from_json("record", schema)
    )


def request_param(request: Column, name: str) -> Column:
    """Value of query parameter ``name`` in a request string like ``a=1&b=2``."""
    return F.regexp_extract(request, rf"(?:^|&){name}=([^&]*)", 1)
