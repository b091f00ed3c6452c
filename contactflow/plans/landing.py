"""Landing jobs: contact API responses into records, quarantine, de-duplicated pages."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.operators.pages import explode_records, good_pages, parse_pages, quarantined_pages, record_fields
from contactflow.plans.sqltext import GOOD_FETCH_SQL
from contactflow.schemas import RAW_TABLES
from contactflow.session import work_dir
from contactflow.sources.files import append_raw_json, read_raw_json, run_folder
from contactflow.sources.tables import read_table


LANDING_BATCH = "landing_batch"


def land_pages(spark: SparkSession, pages: DataFrame, landing: str, quarantine: str) -> DataFrame:
    """Append the records of good fetches to ``landing`` and failed fetches to ``quarantine``.

    Each call adds a new ``landing_batch=<id>`` partition to both folders, so a rerun adds a
    batch and never rewrites an earlier one. A batch without rows still leaves a readable,
    empty partition. Returns the landed batch read back. The parsed responses are kept for the two writes so bodies are parsed once.
    """
    batch = uuid.uuid4().hex
    parsed = parse_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = explode_records(parsed, ["fetch_id"]).select("fetch_id", *record_fields(F.col("__r")))
        records.write.parquet(f"{landing}/{LANDING_BATCH}={batch}")
        bad = parsed.where(F.col("reason").isNotNull()).select(
            "fetch_id", "request_path", "page_no", "status_code", "fetched_at", "reason"
        )
        bad.write.parquet(f"{quarantine}/{LANDING_BATCH}={batch}")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{landing}/{LANDING_BATCH}={batch}")


def land_contact_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw contact records of every good fetch, landed as a new batch (a page fetched twice lands twice)."""
    root = work_dir(spark, "landing")
    return land_pages(spark, read_table(spark, source_dir, "contact_pages"), f"{root}/raw", f"{root}/quarantine")


def append_raw_contacts(spark: SparkSession, source_dir: str, run_id: str = "1111") -> DataFrame:
    """Both API runs' contact records appended whole to one run's raw JSON, and everything read back."""
    raw = run_folder(f"{work_dir(spark, 'raw_json')}/raw/donation", run_id, "contacts-json")
    for table in ("contact_pages", "contact_relisting"):
        records = explode_records(parse_pages(read_table(spark, source_dir, table)), ["fetch_id"])
        append_raw_json(records.select(F.col("__r").alias("record")), raw)
    return read_raw_json(spark, raw).select(
        F.try_variant_get("record", "$.contactid", "string").alias("contactid"),
        F.try_variant_get("record", "$.versionnumber", "bigint").alias("versionnumber"),
        F.try_variant_get("record", "$['@odata.etag']", "string").alias("etag"),
        "members",
    )


def api_response_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetches that cannot be landed, with the first failing check."""
    return quarantined_pages(read_table(spark, source_dir, "contact_pages"))


def dedup_landed_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of each request path's earliest good fetch (ties by smallest fetch_id).

    The winner per path is chosen on the small (path, time, id) columns; only the winning
    fetches' records are then unwrapped.
    """
    pages = good_pages(read_table(spark, source_dir, "contact_pages"))
    winners = pages.groupBy("request_path").agg(
        F.min(F.struct("fetched_at", "fetch_id")).getField("fetch_id").alias("fetch_id")
    )
    chosen = pages.join(winners, ["request_path", "fetch_id"], "left_semi")
    return explode_records(chosen, ["fetch_id", "request_path"]).select(
        "fetch_id",
        "request_path",
        F.try_variant_get("__r", "$.contactid", "string").alias("contactid"),
        F.try_variant_get("__r", "$.versionnumber", "bigint").alias("versionnumber"),
    )


def landing_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every raw table (duplicates included), one row per table."""
    counts = [
        read_table(spark, source_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in RAW_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


API_RESPONSE_QUARANTINE_SQL = """
SELECT fetch_id, request_path, page_no, status_code, fetched_at,
  CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_status'
       WHEN NOT json_valid(body) OR NOT regexp_matches(body, '^[ \\t\\r\\n]*\\{[\\s\\S]*\\}[ \\t\\r\\n]*$') THEN 'malformed_json'
       WHEN json_type(CASE WHEN json_valid(body) THEN body END, '$.value') IS DISTINCT FROM 'ARRAY' THEN 'missing_value'
  END AS reason
FROM contact_pages
WHERE NOT (""" + GOOD_FETCH_SQL + """)
"""

_TEXT_FIELDS = [
    "contactid", "jobtitle", "firstname", "lastname", "company",
]
_CONTACT_TEXT_AFTER = [
    "createdon", "emailaddress1", "emailaddress2", "emailaddress3",
    "address1_line1", "address1_line2", "address2_line1", "address2_line2", "address3_line1", "address3_line2",
    "address1_city", "address2_city", "address3_city",
    "address1_stateorprovince", "address2_stateorprovince", "address3_stateorprovince",
    "address1_postalcode", "address2_postalcode", "address3_postalcode",
    "address1_country", "address2_country", "address3_country",
    "telephone1", "telephone2", "telephone3",
]

LAND_CONTACT_PAGES_SQL = (
    "WITH g AS (SELECT fetch_id, body FROM contact_pages WHERE " + GOOD_FETCH_SQL + "),\n"
    "e AS (SELECT g.fetch_id, j.value AS r FROM g, json_each(g.body, '$.value') AS j)\n"
    "SELECT fetch_id, "
    + ", ".join(f"r->>'{c}' AS {c}" for c in _TEXT_FIELDS)
    + ", CAST(r->>'donotphone' AS BOOLEAN) AS donotphone, "
    + ", ".join(f"r->>'{c}' AS {c}" for c in _CONTACT_TEXT_AFTER)
    + ", CAST(r->>'statecode' AS INTEGER) AS statecode,"
    " CAST(r->>'modifiedon' AS TIMESTAMPTZ) AS modifiedon,"
    " CAST(r->>'versionnumber' AS BIGINT) AS versionnumber FROM e"
)

DEDUP_LANDED_PAGES_SQL = (
    "WITH g AS (SELECT fetch_id, request_path, fetched_at, body FROM contact_pages WHERE " + GOOD_FETCH_SQL + "),\n"
    "w AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY request_path ORDER BY fetched_at, fetch_id) = 1)\n"
    "SELECT w.fetch_id, w.request_path, j.value->>'contactid' AS contactid,"
    " CAST(j.value->>'versionnumber' AS BIGINT) AS versionnumber FROM w, json_each(w.body, '$.value') AS j"
)

LANDING_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES
)

APPEND_RAW_CONTACTS_SQL = " UNION ALL ".join(
    f"""
SELECT j.value->>'contactid' AS contactid, CAST(j.value->>'versionnumber' AS BIGINT) AS versionnumber,
  j.value->>'$."@odata.etag"' AS etag, CAST(len(json_keys(j.value)) AS INTEGER) AS members
FROM (SELECT body FROM {table} WHERE {GOOD_FETCH_SQL}) g, json_each(g.body, '$.value') AS j"""
    for table in ("contact_pages", "contact_relisting")
)
