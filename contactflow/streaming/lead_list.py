"""The merged lead list, kept current while new versions of contacts arrive.

The list is a full outer join of contacts and customers on e-mail. A changed contact only touches its own
rows and, for the e-mail it had and the one it has now, the customers without a partner. Every batch
therefore writes just these, each kind in its own ``batch_id=N`` partition under one root:

    leads/       rows of the contacts that the batch brought a new version of
    emails/      by how many contacts the batch raised or lowered the users of an e-mail
    unmatched/   customers of those e-mails that nobody uses now
    contacts/    version and e-mail of the batch's contacts; written last, so it commits the batch

The current list takes each contact's rows from the last batch that changed the contact, and each
e-mail's unmatched customers from the last batch that touched the e-mail. A repeated batch reads only the
batches before it and replaces its own partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contactflow.functions.text import first_usable, stage
from contactflow.operators.contacts import may_phone, normalize_contacts
from contactflow.operators.customers import stage_strings
from contactflow.operators.leads import prefixed
from contactflow.operators.pages import explode_records, parse_pages, record_fields
from contactflow.operators.versions import latest_versions
from contactflow.schemas import CONTACT_FIELDS, CONTACT_PREFIX, EMAIL_SLOTS, MERGED_LEAD_COLUMNS, SALES_PREFIX
from contactflow.session import cut_lineage, path_exists
from contactflow.streaming.feeds import BATCH, start_stream

# Batch number of the contacts that are there before the stream.
SNAPSHOT = -1


def _customer_email() -> Column:
    """A customer's staged e-mail, '' if there is none; no staged text is ''."""
    return F.coalesce(F.col(SALES_PREFIX + "EmailAddress"), F.lit(""))


def lead_customers(customers: DataFrame) -> DataFrame:
    """Flattened customers as they stand in the lead list, stored once for all batches."""
    return cut_lineage(prefixed(stage_strings(customers), SALES_PREFIX))


def _known_contacts(spark: SparkSession, root: str, before: int) -> DataFrame | None:
    """Each contact's version and e-mail after the batches before ``before``."""
    if not path_exists(spark, f"{root}/contacts"):
        return None
    rows = spark.read.parquet(f"{root}/contacts").where(F.col(BATCH) < before)
    newest = F.max_by(F.struct("versionnumber", "email"), F.col(BATCH)).alias("known")
    return rows.groupBy("contactid").agg(newest).select("contactid", "known.*")


def apply_contacts(spark: SparkSession, root: str, records: DataFrame, customers: DataFrame, batch_id: int) -> None:
    """Bring the list up to date with contact ``records``. Those without an id or a version are ignored.

    A record counts if its version is at least as new as the one known. ``customers`` come from
    :func:`lead_customers`; the first batch also lists those whose e-mail no contact has.
    """
    newest = latest_versions(records.where("versionnumber is not null"), CONTACT_FIELDS)
    known = _known_contacts(spark, root, batch_id)
    if known is None:
        changed = newest.withColumn("old_email", F.lit(None).cast("string"))
    else:
        known = known.select("contactid", F.col("versionnumber").alias("old_version"), F.col("email").alias("old_email"))
        newer = F.col("old_version").isNull() | (F.col("versionnumber") >= F.col("old_version"))
        changed = newest.join(known, "contactid", "left").where(newer).drop("old_version")
    email = F.when(may_phone(), stage(first_usable(EMAIL_SLOTS)))
    changed = cut_lineage(changed.withColumn("email", email))

    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{root}/{name}/{BATCH}={batch_id}")

    # Staging trims text; the id in a struct stays as it came, to find the contact's rows again.
    normalized = normalize_contacts(changed).withColumn("key", F.struct("contactid"))
    listed = prefixed(stage_strings(normalized), CONTACT_PREFIX)
    leads = listed.join(customers, F.col(CONTACT_PREFIX + "emailaddress") == F.col(SALES_PREFIX + "EmailAddress"), "left")
    write(leads.select(F.col(CONTACT_PREFIX + "key.contactid").alias("contactid"), *MERGED_LEAD_COLUMNS), "leads")

    steps = changed.select(F.col("old_email").alias("email"), F.lit(-1).alias("step")).unionByName(changed.select("email", F.lit(1).alias("step")))
    steps = steps.where("email is not null")
    if known is None:
        steps = steps.unionByName(customers.select(_customer_email().alias("email"), F.lit(0).alias("step")))
    write(steps.groupBy("email").agg(F.sum("step").alias("step")), "emails")

    emails = spark.read.parquet(f"{root}/emails").where(F.col(BATCH) <= batch_id)
    touched = emails.where(F.col(BATCH) == batch_id).select("email")
    unused = emails.join(touched, "email", "left_semi").groupBy("email").agg(F.sum("step").alias("users")).where("users = 0").select("email")
    write(customers.withColumn("email", _customer_email()).join(unused, "email"), "unmatched")

    write(changed.select("contactid", "versionnumber", "email"), "contacts")


def current_leads(spark: SparkSession, root: str) -> DataFrame:
    """The lead list after the last committed batch."""
    contacts = spark.read.parquet(f"{root}/contacts")
    last = contacts.agg(F.max(BATCH)).first()[0]
    committed = F.col(BATCH) <= F.lit(SNAPSHOT if last is None else last)
    newest = contacts.groupBy("contactid").agg(F.max(BATCH).alias(BATCH))
    touched = spark.read.parquet(f"{root}/emails").where(committed).groupBy("email").agg(F.max(BATCH).alias(BATCH))
    leads = spark.read.parquet(f"{root}/leads").join(newest, ["contactid", BATCH])
    unmatched = spark.read.parquet(f"{root}/unmatched").join(touched, ["email", BATCH])
    return leads.select(*MERGED_LEAD_COLUMNS).unionByName(unmatched.drop("email", BATCH), allowMissingColumns=True)


def lead_list_stream(spark: SparkSession, pages: DataFrame, customers: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Apply arriving API responses to the list at ``root``; bad ones go to ``root/quarantine``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_pages(batch).persist()
        try:
            bad = parsed.where("reason is not null").select("fetch_id", "request_path", "page_no", "status_code", "fetched_at", "reason")
            bad.write.mode("overwrite").parquet(f"{root}/quarantine/{BATCH}={batch_id}")
            apply_contacts(spark, root, explode_records(parsed, ["fetch_id"]).select(*record_fields(F.col("__r"))), customers, batch_id)
        finally:
            parsed.unpersist()

    return start_stream(pages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), trigger)
