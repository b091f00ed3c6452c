"""Validating and unwrapping fetched responses of the contact API.

A fetch is *good* when its HTTP status is 200 and its body is one JSON object whose
``value`` member is an array. Bodies are parsed once into Spark's VARIANT type
(``try_parse_json`` yields NULL for text that is not JSON), and the record fields are
read from the parsed value by exact member name, so nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.schemas import CONTACT_SCHEMA

# Reasons a fetch cannot be landed, in the order they are checked.
HTTP_STATUS = "http_status"
MALFORMED_JSON = "malformed_json"
MISSING_VALUE = "missing_value"

# JSON's insignificant white space.
_JSON_SPACE = " \t\r\n"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``records`` (the value array, or NULL) and ``reason`` (NULL when good)."""
    # The parser stops after the first value. As one of two members, the body must be one value and no more.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"end"]')))
    members = F.try_variant_get(wrapped, "$", "array<variant>")
    v = F.when((F.size(members) == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == "end"), members[0])
    text = F.trim(F.col("body"), F.lit(_JSON_SPACE))
    is_object = v.isNotNull() & text.startswith("{") & text.endswith("}")
    records = F.try_variant_get(v, "$.value", "array<variant>")
    parsed = pages.select("*", F.when(is_object, records).alias("records"), is_object.alias("__obj"))
    reason = (
        F.when(~F.coalesce(F.col("status_code") == 200, F.lit(False)), F.lit(HTTP_STATUS))
        .when(~F.col("__obj"), F.lit(MALFORMED_JSON))
        .when(F.col("records").isNull(), F.lit(MISSING_VALUE))
    )
    return parsed.select(*pages.columns, F.when(reason.isNull(), F.col("records")).alias("records"), reason.alias("reason")).drop("__obj")


def good_pages(pages: DataFrame) -> DataFrame:
    return parse_pages(pages).where(F.col("reason").isNull())


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Fetches that cannot be landed, with the first reason they fail."""
    return parse_pages(pages).where(F.col("reason").isNotNull()).select(
        "fetch_id", "request_path", "page_no", "status_code", "fetched_at", "reason"
    )


def _utc_timestamp(text: Column) -> Column:
    """ISO-8601 text as a timestamp; text without an offset is read as UTC."""
    has_offset = text.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    return F.try_to_timestamp(F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z"))))


def record_fields(record: Column) -> list[Column]:
    """The 31 contact fields and the version fields of one record, by exact member name."""
    cols = [
        F.try_variant_get(record, f"$.{f.name}", "boolean" if isinstance(f.dataType, T.BooleanType) else "string").alias(f.name)
        for f in CONTACT_SCHEMA.fields
    ]
    cols += [
        F.try_variant_get(record, "$.statecode", "int").alias("statecode"),
        _utc_timestamp(F.try_variant_get(record, "$.modifiedon", "string")).alias("modifiedon"),
        F.try_variant_get(record, "$.versionnumber", "bigint").alias("versionnumber"),
    ]
    return cols


def explode_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``records`` (column ``__r``); fetches without records give none.

    ``posexplode_outer`` plus a filter on the position is used instead of ``explode``: the
    optimizer derives a ``size(records) > 0`` filter from a plain ``explode`` and pushes it
    below the projection, which would parse every body a second time.
    """
    return (
        parsed.select(*keep, F.posexplode_outer("records").alias("__pos", "__r"))
        .where(F.col("__pos").isNotNull())
        .drop("__pos")
    )


def unwrap_records(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of the value array of every good fetch, with ``keep`` columns."""
    keep = keep or ["fetch_id"]
    return explode_records(parse_pages(pages), keep).select(*keep, *record_fields(F.col("__r")))
