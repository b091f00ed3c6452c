"""Version-history jobs over the landed contact records, and incremental extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.keys import phone_digits
from contactflow.functions.text import stage
from contactflow.operators import master as master_ops
from contactflow.operators import versions as version_ops
from contactflow.operators.contacts import contact_slot_values
from contactflow.operators.pages import quarantined_pages, unwrap_records
from contactflow.plans.sqltext import GOOD_FETCH_SQL, digits, staged
from contactflow.schemas import EMAIL_SLOTS, PHONE_SLOTS
from contactflow.session import work_dir
from contactflow.sources.files import run_folder
from contactflow.sources.tables import read_table
from contactflow.sources.versioned import latest_version, read_version, write_version


def latest_contact_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest landed version of each contact."""
    cols = ["modifiedon", "statecode", "donotphone", "emailaddress1", "telephone1", "lastname"]
    return version_ops.latest_versions(read_table(spark, source_dir, "contacts"), cols).select(
        "contactid", "versionnumber", *cols
    )


def contact_history_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each contact version started and stopped being current."""
    return version_ops.history_intervals(read_table(spark, source_dir, "contacts"))


def consent_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of phone consent between consecutive versions of a contact."""
    return version_ops.consent_changes(read_table(spark, source_dir, "contacts"))


def contact_changes_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact versions and changed contacts per UTC day of change."""
    return version_ops.daily_changes(read_table(spark, source_dir, "contacts"))


def callable_contacts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of the contact list at the end of each month, and how much of it may be phoned."""
    return version_ops.consent_by_month(read_table(spark, source_dir, "contacts"))


def _refusing(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["donotphone", *EMAIL_SLOTS, *PHONE_SLOTS]
    newest = version_ops.latest_versions(read_table(spark, source_dir, "contacts"), cols)
    return newest.where(F.col("donotphone") == F.lit(True))


def do_not_call_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone numbers (as digits) of contacts whose current version refuses calls."""
    phones = contact_slot_values(_refusing(spark, source_dir), PHONE_SLOTS, ["contactid"], "phone")
    return (
        phones.select(phone_digits("phone").alias("phone_digits"), "contactid")
        .where(F.col("phone_digits").isNotNull())
        .groupBy("phone_digits")
        .agg(F.countDistinct("contactid").alias("contacts"))
    )


def suppressed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose e-mail belongs to a contact who currently refuses calls."""
    emails = (
        contact_slot_values(_refusing(spark, source_dir), EMAIL_SLOTS, ["contactid"], "email")
        .select("contactid", stage("email").alias("email"))
        .where(F.col("email").isNotNull())
        .distinct()
    )
    customers = (
        read_table(spark, source_dir, "db_customer")
        .select("CustomerID", stage("EmailAddress").alias("email"))
        .where(F.col("email").isNotNull())
    )
    return customers.join(emails, "email").select("CustomerID", "contactid").distinct()


CUSTOMER_EXTRACT_COLUMNS = ["CustomerID", "Title", "FirstName", "LastName", "EmailAddress", "CompanyName", "Phone", "ModifiedDate"]
DEFAULT_WATERMARK = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _aware(ts: dt.datetime) -> dt.datetime:
    """PySpark returns timestamps as naive local time; make them explicit UTC instants."""
    return ts.astimezone(dt.timezone.utc)


def extract_changed_customers(
    spark: SparkSession, customers: DataFrame, state_root: str, initial_watermark: dt.datetime
) -> tuple[DataFrame, dt.datetime]:
    """Extract customers changed after the stored watermark, then advance it.

    ``state_root`` holds two versioned tables: ``watermark`` and ``extract``. Run ``n`` reads
    the watermark of version ``n-1`` (or ``initial_watermark``), writes the extract as version
    ``n``, and only then stores the new watermark as version ``n``. A run that stops before
    the watermark is stored is repeated from the old watermark and replaces its extract.
    """
    wm_root, ex_root = f"{state_root}/watermark", f"{state_root}/extract"
    last = latest_version(spark, wm_root)
    run = 0 if last is None else last + 1
    watermark = initial_watermark if last is None else _aware(read_version(spark, wm_root, last).first()["watermark"])
    changed = customers.where(F.col("ModifiedDate") > F.lit(watermark)).select(*CUSTOMER_EXTRACT_COLUMNS)
    write_version(changed, ex_root, run)
    extract = read_version(spark, ex_root, run)
    newest = extract.agg(F.max("ModifiedDate")).first()[0]
    new_watermark = _aware(newest) if newest is not None else watermark
    write_version(spark.createDataFrame([(new_watermark,)], "watermark timestamp"), wm_root, run)
    return extract, new_watermark


def incremental_customer_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers changed since the watermark 2025-01-01T00:00:00Z, extracted into a new state folder."""
    extract, _ = extract_changed_customers(
        spark, read_table(spark, source_dir, "db_customer"), work_dir(spark, "customer_extract"), DEFAULT_WATERMARK
    )
    return extract


def contact_master_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master table built from the landed snapshot, then the API change feed applied to it."""
    root = work_dir(spark, "contact_master")
    snapshot = master_ops.as_master_rows(read_table(spark, source_dir, "contacts"), "snapshot")
    master_ops.upsert(spark, root, snapshot, 0)
    feed = master_ops.as_master_rows(unwrap_records(read_table(spark, source_dir, "contact_pages")), "feed")
    return master_ops.upsert(spark, root, feed, 1)


def ingest_run(spark: SparkSession, root: str, run_id: str, pages: DataFrame) -> DataFrame:
    """Take one API run into the contact master at ``root/master``; returns what the run changed.

    The run's records and its bad responses go to folders of its own under ``root/landing`` and
    ``root/quarantine``, replacing an earlier attempt. One row per contact of the run compares its newest
    version with the master: 'new', 'updated', 'unchanged' or 'stale'. This report is kept per master
    version before the master moves on, and the master only gets a new version if there is news. So a
    repeated or restarted run adds nothing, and the order of runs doesn't matter.
    """
    landing, quarantine = (run_folder(f"{root}/{name}", run_id, "contacts") for name in ("landing", "quarantine"))
    unwrap_records(pages, ["fetch_id"]).write.mode("overwrite").parquet(landing)
    quarantined_pages(pages).write.mode("overwrite").parquet(quarantine)

    master, reports = f"{root}/master", run_folder(f"{root}/changes", run_id, "contacts")
    version = latest_version(spark, master)
    newest = master_ops.newest_per_contact(master_ops.as_master_rows(spark.read.parquet(landing), "feed"))
    known = newest.limit(0) if version is None else read_version(spark, master, version)
    compared = newest.select("contactid", "versionnumber").join(
        known.select("contactid", F.col("versionnumber").alias("previous_version")), "contactid", "left"
    )
    change = (
        F.when(F.col("previous_version").isNull(), "new")
        .when(F.col("versionnumber") > F.col("previous_version"), "updated")
        .when(F.col("versionnumber") == F.col("previous_version"), "unchanged")
        .otherwise("stale")
    )
    before = -1 if version is None else version
    write_version(compared.withColumn("change", change), reports, before + 1)
    report = read_version(spark, reports, before + 1)
    if not report.where(F.col("change").isin("new", "updated")).isEmpty():
        master_ops.upsert(spark, master, newest, before + 1)
    return report


def ingest_contact_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """A second API run taken in on top of the snapshot and the first run."""
    root = work_dir(spark, "ingest")
    snapshot = master_ops.as_master_rows(read_table(spark, source_dir, "contacts"), "snapshot")
    master_ops.upsert(spark, f"{root}/master", snapshot, 0)
    ingest_run(spark, root, "first", read_table(spark, source_dir, "contact_pages"))
    second = read_table(spark, source_dir, "contact_relisting")
    named = second.select("run_id").first()
    return ingest_run(spark, root, named["run_id"] if named else "second", second)


_LATEST = "(SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY versionnumber DESC) = 1)"

LATEST_CONTACT_VERSIONS_SQL = f"""
SELECT contactid, versionnumber, modifiedon, statecode, donotphone, emailaddress1, telephone1, lastname FROM {_LATEST}
"""

_VERSIONS = "(SELECT contactid, versionnumber, min(modifiedon) AS modifiedon, min(donotphone::INT) AS dnp FROM contacts GROUP BY 1, 2)"

CONTACT_HISTORY_INTERVALS_SQL = f"""
SELECT contactid, versionnumber, modifiedon AS valid_from,
  lead(modifiedon) OVER w AS valid_to, lead(versionnumber) OVER w IS NULL AS is_current
FROM {_VERSIONS} WINDOW w AS (PARTITION BY contactid ORDER BY versionnumber)
"""

CONSENT_CHANGES_SQL = f"""
SELECT contactid, versionnumber, changed_at, old_donotphone, new_donotphone FROM (
  SELECT contactid, versionnumber, modifiedon AS changed_at,
    CAST(lag(dnp) OVER w AS BOOLEAN) AS old_donotphone, CAST(dnp AS BOOLEAN) AS new_donotphone,
    lag(versionnumber) OVER w AS prev
  FROM {_VERSIONS} WINDOW w AS (PARTITION BY contactid ORDER BY versionnumber))
WHERE prev IS NOT NULL AND old_donotphone IS DISTINCT FROM new_donotphone
"""

CONTACT_CHANGES_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', modifiedon) AS DATE) AS day, count(*) AS versions, count(DISTINCT contactid) AS contacts
FROM {_VERSIONS} WHERE modifiedon IS NOT NULL GROUP BY 1
"""

CALLABLE_CONTACTS_BY_MONTH_SQL = """
WITH m AS (SELECT DISTINCT date_trunc('month', timezone('UTC', modifiedon)) AS month FROM contacts),
s AS (SELECT m.month, donotphone FROM m JOIN contacts c ON timezone('UTC', c.modifiedon) < m.month + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY m.month, contactid ORDER BY versionnumber DESC) = 1)
SELECT CAST(month AS DATE) AS month, count(*) AS contacts, count(*) FILTER (WHERE NOT donotphone) AS callable,
  count(*) FILTER (WHERE donotphone) AS refusing, count(*) FILTER (WHERE donotphone IS NULL) AS unknown
FROM s GROUP BY 1
"""

DO_NOT_CALL_LIST_SQL = f"""
WITH r AS (SELECT * FROM {_LATEST} WHERE donotphone),
p AS (SELECT contactid, {digits('telephone1')} AS d FROM r UNION ALL
      SELECT contactid, {digits('telephone2')} FROM r UNION ALL
      SELECT contactid, {digits('telephone3')} FROM r)
SELECT d AS phone_digits, count(DISTINCT contactid) AS contacts FROM p WHERE d IS NOT NULL GROUP BY d
"""

SUPPRESSED_CUSTOMERS_SQL = f"""
WITH r AS (SELECT * FROM {_LATEST} WHERE donotphone),
e AS (SELECT contactid, {staged('emailaddress1')} AS email FROM r UNION ALL
      SELECT contactid, {staged('emailaddress2')} FROM r UNION ALL
      SELECT contactid, {staged('emailaddress3')} FROM r)
SELECT DISTINCT c.CustomerID, e.contactid
FROM db_customer c JOIN e ON {staged('c.EmailAddress')} = e.email
"""

INCREMENTAL_CUSTOMER_EXTRACT_SQL = """
SELECT CustomerID, Title, FirstName, LastName, EmailAddress, CompanyName, Phone, ModifiedDate
FROM db_customer WHERE ModifiedDate > TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

CONTACT_MASTER_UPSERT_SQL = """
WITH g AS (SELECT fetch_id, body FROM contact_pages WHERE """ + GOOD_FETCH_SQL + """),
f AS (SELECT j.value->>'contactid' AS contactid, CAST(j.value->>'versionnumber' AS BIGINT) AS versionnumber,
        CAST(j.value->>'modifiedon' AS TIMESTAMPTZ) AS modifiedon, CAST(j.value->>'donotphone' AS BOOLEAN) AS donotphone,
        j.value->>'emailaddress1' AS emailaddress1, j.value->>'telephone1' AS telephone1
      FROM g, json_each(g.body, '$.value') AS j),
r AS (SELECT contactid, versionnumber, modifiedon, donotphone, emailaddress1, telephone1, 'snapshot' AS source, 0 AS rk FROM contacts
      UNION ALL SELECT *, 'feed', 1 FROM f)
SELECT contactid, versionnumber, modifiedon, donotphone, emailaddress1, telephone1, source FROM r
WHERE contactid IS NOT NULL AND versionnumber IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY versionnumber DESC, rk DESC) = 1
"""

_RUN_RECORDS = f"""SELECT j.value->>'contactid' AS contactid, CAST(j.value->>'versionnumber' AS BIGINT) AS versionnumber
FROM (SELECT body FROM contact_relisting WHERE {GOOD_FETCH_SQL}) g, json_each(g.body, '$.value') AS j"""

INGEST_CONTACT_RUN_SQL = f"""
WITH m AS ({CONTACT_MASTER_UPSERT_SQL}),
r AS (SELECT contactid, max(versionnumber) AS versionnumber FROM ({_RUN_RECORDS})
      WHERE contactid IS NOT NULL AND versionnumber IS NOT NULL GROUP BY 1)
SELECT r.contactid, r.versionnumber, m.versionnumber AS previous_version,
  CASE WHEN m.versionnumber IS NULL THEN 'new' WHEN r.versionnumber > m.versionnumber THEN 'updated'
       WHEN r.versionnumber = m.versionnumber THEN 'unchanged' ELSE 'stale' END AS change
FROM r LEFT JOIN m ON r.contactid = m.contactid
"""
