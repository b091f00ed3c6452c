"""Streaming jobs as functions of ``(spark, source_dir)``.

Each job streams ``contact_pages`` from ``source_dir`` until every available response
is processed (``availableNow``), into a fresh folder under the checkpoint root, and
returns the job's final table read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.streaming import StreamingQuery

from contactflow.operators import master as master_ops
from contactflow.plans.landing import LAND_CONTACT_PAGES_SQL
from contactflow.plans.leads import flattened_customers
from contactflow.plans.sqltext import FLAT_CUSTOMERS_SQL, GOOD_FETCH_SQL, MERGED_COLUMNS_SQL, NORMALIZED_CONTACTS_SQL, staged, staged_lists_sql
from contactflow.schemas import CONTACT_FIELDS
from contactflow.session import work_dir
from contactflow.sources.tables import read_table
from contactflow.streaming import feeds, lead_list

# The table may be one file or a folder of part files. A stream reads a single file only by a pattern.
PAGES_TABLE = "contact_pages.parque[t]"
UNTIL_DONE = {"availableNow": True}


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.read_pages_stream(spark, f"{source_dir.rstrip('/')}/{PAGES_TABLE}")


def stream_contact_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed records after streaming every response (quarantine written alongside)."""
    root = work_dir(spark, "stream_landing")
    _finish(feeds.landing_stream(_pages(spark, source_dir), f"{root}/landing", f"{root}/quarantine", f"{root}/_checkpoint", UNTIL_DONE))
    return spark.read.parquet(f"{root}/landing").select(
        "fetch_id", "contactid", "donotphone", "emailaddress1", "telephone1", "statecode", "modifiedon", "versionnumber"
    )


def stream_contact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact master after upserting every streamed feed record into the landed snapshot."""
    root = work_dir(spark, "stream_upsert")
    master, log = f"{root}/master", f"{root}/log"
    snapshot = master_ops.as_master_rows(read_table(spark, source_dir, "contacts"), "snapshot")
    master_ops.upsert(spark, master, snapshot, 0)
    _finish(feeds.upsert_stream(_pages(spark, source_dir), log, f"{root}/_checkpoint", UNTIL_DONE))
    return master_ops.current(spark, master, log)


def stream_dedup_feed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each feed version once, with its earliest fetch."""
    root = work_dir(spark, "stream_dedup")
    _finish(feeds.dedup_stream(_pages(spark, source_dir), f"{root}/out", f"{root}/_checkpoint", UNTIL_DONE))
    rows = feeds.read_batches(spark, f"{root}/out", "contactid string, versionnumber bigint, modifiedon timestamp, fetch_id bigint")
    return feeds.latest_per_key(rows, ["contactid", "versionnumber"])


def stream_hourly_fetch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetches and landed records per hour and status after the whole stream."""
    root = work_dir(spark, "stream_hourly")
    _finish(feeds.hourly_fetch_stream(_pages(spark, source_dir), f"{root}/out", f"{root}/_checkpoint", UNTIL_DONE))
    rows = feeds.read_batches(spark, f"{root}/out", "window_start timestamp, status_code int, fetches bigint, records bigint")
    return feeds.latest_per_key(rows, ["window_start", "status_code"])


def stream_late_record_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, late records and largest lag per hour of arrival after the whole stream."""
    root = work_dir(spark, "stream_late")
    _finish(feeds.late_record_stream(_pages(spark, source_dir), f"{root}/out", f"{root}/_checkpoint", UNTIL_DONE))
    rows = feeds.read_batches(spark, f"{root}/out", "window_start timestamp, records bigint, late_records bigint, max_lag_seconds bigint")
    return feeds.latest_per_key(rows, ["window_start"])


def stream_consent_change_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consent-change alerts for streamed feed versions, against the landed history."""
    root = work_dir(spark, "stream_alerts")
    feeds.bucket_history(read_table(spark, source_dir, "contacts"), f"{root}/history")
    _finish(feeds.consent_alert_stream(spark, _pages(spark, source_dir), f"{root}/history", root, f"{root}/_checkpoint", UNTIL_DONE))
    return feeds.current_alerts(spark, root)


def stream_leads_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed records matched by e-mail to the flattened customers."""
    root = work_dir(spark, "stream_enrichment")
    known = feeds.customer_emails(flattened_customers(spark, source_dir))
    _finish(feeds.enrichment_stream(_pages(spark, source_dir), known, f"{root}/out", f"{root}/_checkpoint", UNTIL_DONE))
    return spark.read.parquet(f"{root}/out")


def stream_lead_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged lead list after every streamed response, starting from the landed contacts."""
    root = work_dir(spark, "stream_lead_list")
    customers = lead_list.lead_customers(flattened_customers(spark, source_dir))
    lead_list.apply_contacts(spark, root, read_table(spark, source_dir, "contacts"), customers, lead_list.SNAPSHOT)
    _finish(lead_list.lead_list_stream(spark, _pages(spark, source_dir), customers, root, f"{root}/_checkpoint", UNTIL_DONE))
    return lead_list.current_leads(spark, root)


_RECORDS = f"(SELECT r.*, p.fetched_at FROM ({LAND_CONTACT_PAGES_SQL}) r JOIN contact_pages p USING (fetch_id))"

STREAM_CONTACT_LANDING_SQL = f"""
SELECT fetch_id, contactid, donotphone, emailaddress1, telephone1, statecode, modifiedon, versionnumber
FROM ({LAND_CONTACT_PAGES_SQL})
"""

STREAM_DEDUP_FEED_RECORDS_SQL = f"""
SELECT contactid, versionnumber, modifiedon, fetch_id FROM {_RECORDS}
WHERE contactid IS NOT NULL AND versionnumber IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contactid, versionnumber ORDER BY fetched_at, fetch_id) = 1
"""


STREAM_HOURLY_FETCH_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, status_code, count(*) AS fetches,
  CAST(coalesce(sum(CASE WHEN {GOOD_FETCH_SQL} THEN json_array_length(CASE WHEN json_valid(body) THEN body END, '$.value') ELSE 0 END), 0) AS BIGINT) AS records
FROM contact_pages GROUP BY 1, 2
"""

STREAM_LATE_RECORD_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, count(*) AS records,
  count(*) FILTER (WHERE epoch_us(fetched_at) - epoch_us(modifiedon) > 86400000000) AS late_records,
  CAST(floor(max(epoch_us(fetched_at) - epoch_us(modifiedon)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM {_RECORDS} WHERE modifiedon IS NOT NULL AND fetched_at IS NOT NULL GROUP BY 1
"""

STREAM_CONSENT_CHANGE_ALERTS_SQL = f"""
WITH f AS (SELECT DISTINCT contactid, versionnumber, donotphone FROM ({LAND_CONTACT_PAGES_SQL})
           WHERE contactid IS NOT NULL AND versionnumber IS NOT NULL),
v AS (SELECT contactid, versionnumber, bool_or(is_feed) AS is_feed,
        arg_max(donotphone, is_feed::INT) AS donotphone
      FROM (SELECT contactid, versionnumber, donotphone, false AS is_feed FROM contacts
            UNION ALL SELECT contactid, versionnumber, donotphone, true FROM f)
      GROUP BY 1, 2),
c AS (SELECT contactid, versionnumber, is_feed, lag(donotphone) OVER w AS old_donotphone,
        donotphone AS new_donotphone, lag(versionnumber) OVER w AS prev
      FROM v WINDOW w AS (PARTITION BY contactid ORDER BY versionnumber))
SELECT contactid, versionnumber, old_donotphone, new_donotphone FROM c
WHERE is_feed AND prev IS NOT NULL AND old_donotphone IS DISTINCT FROM new_donotphone
"""

_FIRST_EMAIL = "COALESCE(NULLIF(emailaddress1, ''), NULLIF(emailaddress2, ''), NULLIF(emailaddress3, ''))"

STREAM_LEADS_ENRICHMENT_SQL = f"""
WITH r AS (SELECT fetch_id, contactid, versionnumber, {staged(_FIRST_EMAIL)} AS email FROM ({LAND_CONTACT_PAGES_SQL})),
s AS (SELECT CustomerID, {staged('EmailAddress')} AS email FROM ({FLAT_CUSTOMERS_SQL}))
SELECT r.fetch_id, r.contactid, r.versionnumber, s.CustomerID, r.email FROM r JOIN s ON r.email = s.email
"""

_ALL_VERSIONS = " UNION ALL ".join(
    f"SELECT {', '.join(CONTACT_FIELDS)}, versionnumber, {rank} AS rank FROM {rows}" for rank, rows in [(0, "contacts"), (1, f"({LAND_CONTACT_PAGES_SQL})")]
)
_NEWEST = f"""(SELECT * FROM ({_ALL_VERSIONS}) WHERE contactid IS NOT NULL AND versionnumber IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY versionnumber DESC, rank DESC) = 1)"""

STREAM_LEAD_LIST_SQL = (
    staged_lists_sql(NORMALIZED_CONTACTS_SQL.replace("FROM contacts", f"FROM {_NEWEST}"))
    + f"SELECT {MERGED_COLUMNS_SQL} FROM n FULL OUTER JOIN f ON n.emailaddress = f.EmailAddress"
)
