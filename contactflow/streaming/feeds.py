"""Structured Streaming jobs over the contact API's responses.

Every job reads the responses as a stream, keeps its progress (and any aggregation
state) in a checkpoint folder, and writes through sinks that tolerate a replayed
micro-batch:

* ``foreachBatch`` writers put each micro-batch in its own ``batch_id=N`` partition
  with overwrite, so a batch replayed after a stop replaces its earlier attempt;
* aggregations run in ``update`` mode, each batch writing the keys it changed; the
  current table is the newest row per key (:func:`latest_per_key`);
* the stream-static enrichment uses the file sink, whose metadata log makes it
  exactly-once.

The ``*_stream`` functions start a query and return it; callers choose the trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from contactflow.functions.text import first_usable, stage
from contactflow.operators import master as master_ops
from contactflow.operators.pages import explode_records, parse_pages, record_fields
from contactflow.operators.sequence import with_neighbours
from contactflow.schemas import CONTACT_PAGES_SCHEMA, EMAIL_SLOTS
from contactflow.session import cut_lineage, path_exists

BATCH = "batch_id"
LATE_AFTER_MICROS = 24 * 3600 * 1_000_000


def read_pages_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Fetched responses arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(CONTACT_PAGES_SCHEMA).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_stream(writer: DataStreamWriter, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path) if path else writer.start()


def _batch_writer(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed micro-batch partitions of a foreachBatch table (empty if none yet)."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], f"{schema}, {BATCH} int")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Current value of an update-mode table: the row from the newest batch of each key."""
    cols = [c for c in df.columns if c != BATCH]
    best = F.max_by(F.struct(*cols), F.col(BATCH)).alias("__b")
    return df.groupBy(*keys).agg(best).select(*[F.col("__b").getField(c).alias(c) for c in cols])


def landing_stream(pages: DataFrame, landing: str, quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land records of good fetches and quarantine the rest, one partition per micro-batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_pages(batch).persist()
        try:
            records = explode_records(parsed, ["fetch_id"]).select("fetch_id", *record_fields(F.col("__r")))
            records.write.mode("overwrite").parquet(f"{landing}/{BATCH}={batch_id}")
            bad = parsed.where(F.col("reason").isNotNull()).select(
                "fetch_id", "request_path", "page_no", "status_code", "fetched_at", "reason"
            )
            bad.write.mode("overwrite").parquet(f"{quarantine}/{BATCH}={batch_id}")
        finally:
            parsed.unpersist()

    return start_stream(pages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), trigger)


def _feed_records(pages: DataFrame, keep: list[str]) -> DataFrame:
    return explode_records(parse_pages(pages), keep).select(*keep, *record_fields(F.col("__r")))


def upsert_stream(pages: DataFrame, log_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert arriving feed records into the master's change log, one partition per batch.

    Each micro-batch writes only its newest row per contact, so its cost follows the size
    of the batch, not of the master; :func:`contactflow.operators.master.current` merges the
    log with the master at read time and :func:`contactflow.operators.master.compact` folds
    it in. Rewriting a replayed batch's partition makes restarts idempotent.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        feed = master_ops.as_master_rows(_feed_records(batch, ["fetch_id"]), "feed")
        master_ops.newest_per_contact(feed).write.mode("overwrite").parquet(f"{log_root}/{BATCH}={batch_id}")

    return start_stream(pages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), trigger)


def dedup_stream(pages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each (contactid, versionnumber) once, with its earliest fetch; state survives restarts.

    A repeat writes nothing, however late it arrives. Only a fetch that is earlier than the one
    written before comes out again, to correct it. The state holds every version ever seen, so
    long-lived streams should run with Spark's RocksDB state store, which keeps it on disk.
    """
    records = _feed_records(pages, ["fetch_id", "fetched_at"]).where(
        F.col("contactid").isNotNull() & F.col("versionnumber").isNotNull()
    ).withColumn("seen_at", F.current_timestamp())
    first = records.groupBy("contactid", "versionnumber").agg(
        F.min(F.struct("fetched_at", "fetch_id", "modifiedon", "seen_at")).alias("__f")
    )
    # The clock stands still within a micro-batch, so equal stamps mean that this batch brought the row.
    rows = first.where(F.col("__f.seen_at") == F.current_timestamp()).select(
        "contactid", "versionnumber", F.col("__f.modifiedon").alias("modifiedon"), F.col("__f.fetch_id").alias("fetch_id")
    )
    return start_stream(rows.writeStream.outputMode("update").foreachBatch(_batch_writer(out)).option("checkpointLocation", checkpoint), trigger)


def hourly_fetch_stream(pages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Fetches and landed records per UTC hour and status; no row is dropped as late."""
    parsed = parse_pages(pages)
    records = F.when(F.col("reason").isNull(), F.size("records")).otherwise(F.lit(0))
    counts = parsed.groupBy(F.window("fetched_at", "1 hour").alias("w"), "status_code").agg(
        F.count(F.lit(1)).alias("fetches"), F.sum(records).cast("bigint").alias("records")
    )
    rows = counts.select(F.col("w.start").alias("window_start"), "status_code", "fetches", "records")
    return start_stream(rows.writeStream.outputMode("update").foreachBatch(_batch_writer(out)).option("checkpointLocation", checkpoint), trigger)


def late_record_stream(pages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per UTC hour of arrival: records, records over 24 hours late, and the largest lag."""
    records = _feed_records(pages, ["fetched_at"]).where(F.col("modifiedon").isNotNull() & F.col("fetched_at").isNotNull())
    lag = F.unix_micros("fetched_at") - F.unix_micros("modifiedon")
    counts = records.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lag > F.lit(LATE_AFTER_MICROS)).alias("late_records"),
        F.max(lag).alias("__max_lag"),
    )
    rows = counts.select(
        F.col("w.start").alias("window_start"),
        "records",
        "late_records",
        F.floor(F.col("__max_lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )
    return start_stream(rows.writeStream.outputMode("update").foreachBatch(_batch_writer(out)).option("checkpointLocation", checkpoint), trigger)


HISTORY_BUCKETS = 64


def contact_bucket(buckets: int = HISTORY_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64("contactid"), F.lit(buckets)).cast("int").alias("bucket")


def bucket_history(history: DataFrame, path: str, buckets: int = HISTORY_BUCKETS) -> None:
    """Store (contactid, versionnumber, donotphone) of the history, partitioned by contact bucket.

    A micro-batch then reads only the buckets of the contacts it touches.
    """
    versions = history.where(F.col("contactid").isNotNull() & F.col("versionnumber").isNotNull()).select(
        "contactid", "versionnumber", "donotphone"
    )
    bucketed = versions.select("*", contact_bucket(buckets))
    bucketed.repartition(buckets, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)


def consent_alert_stream(
    spark: SparkSession, pages: DataFrame, history_path: str, root: str, checkpoint: str, trigger: dict | None = None,
    buckets: int = HISTORY_BUCKETS,
) -> StreamingQuery:
    """Alerts for feed versions that change a contact's phone consent.

    ``history_path`` holds the history as written by :func:`bucket_history`. Each
    micro-batch logs its feed versions (partitioned by batch and contact bucket), then
    recomputes the alerts of the contacts it touched from their full version list, so a
    version arriving out of order corrects its neighbours' alerts. Only the touched
    buckets of the history and of the log are read: the list of bucket ids (at most
    ``buckets``) prunes partitions at the scan.
    """
    feed_log, alerts, touched_log = f"{root}/feed", f"{root}/alerts", f"{root}/touched"

    def process(batch: DataFrame, batch_id: int) -> None:
        feed = (
            _feed_records(batch, ["fetch_id"])
            .where(F.col("contactid").isNotNull() & F.col("versionnumber").isNotNull())
            .select("contactid", "versionnumber", "donotphone")
            .distinct()
        )
        bucketed = feed.select("*", contact_bucket(buckets))
        bucketed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{feed_log}/{BATCH}={batch_id}")
        landed = spark.read.parquet(f"{feed_log}/{BATCH}={batch_id}")
        touched = landed.select("contactid").distinct()
        touched.write.mode("overwrite").parquet(f"{touched_log}/{BATCH}={batch_id}")
        ids = [r[0] for r in landed.select("bucket").distinct().collect()]
        hist = (
            spark.read.parquet(history_path)
            .where(F.col("bucket").isin(ids))
            .join(touched, "contactid", "left_semi")
            .select("contactid", "versionnumber", "donotphone", F.lit(False).alias("is_feed"))
        )
        all_feed = (
            spark.read.parquet(feed_log)
            .where(F.col("bucket").isin(ids))
            .join(touched, "contactid", "left_semi")
            .select("contactid", "versionnumber", "donotphone", F.lit(True).alias("is_feed"))
        )
        versions = (
            hist.unionByName(all_feed)
            .groupBy("contactid", "versionnumber")
            .agg(F.max("is_feed").alias("is_feed"), F.max_by("donotphone", "is_feed").alias("donotphone"))
        )
        ordered = with_neighbours(versions, "contactid", "versionnumber", ["donotphone"])
        changes = ordered.where(
            F.col("is_feed")
            & F.col("prev_versionnumber").isNotNull()
            & ~F.col("prev_donotphone").eqNullSafe(F.col("donotphone"))
        ).select(
            "contactid",
            "versionnumber",
            F.col("prev_donotphone").alias("old_donotphone"),
            F.col("donotphone").alias("new_donotphone"),
        )
        changes.write.mode("overwrite").parquet(f"{alerts}/{BATCH}={batch_id}")

    return start_stream(pages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), trigger)


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of each contact as computed by the newest micro-batch that touched it."""
    touched = read_batches(spark, f"{root}/touched", "contactid string")
    newest = touched.groupBy("contactid").agg(F.max(BATCH).alias(BATCH))
    alerts = read_batches(
        spark, f"{root}/alerts", "contactid string, versionnumber bigint, old_donotphone boolean, new_donotphone boolean"
    )
    return alerts.join(newest, ["contactid", BATCH]).select("contactid", "versionnumber", "old_donotphone", "new_donotphone")


def customer_emails(customers: DataFrame) -> DataFrame:
    """(CustomerID, staged e-mail) pairs, checkpointed once so micro-batches read a prepared table."""
    keys = customers.select("CustomerID", stage("EmailAddress").alias("email")).where(F.col("email").isNotNull())
    return cut_lineage(keys)


def enrichment_stream(pages: DataFrame, known: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each landed record paired with the customers sharing its e-mail, as it arrives.

    ``known`` holds (CustomerID, email) as made by :func:`customer_emails`; keeping it
    materialised spares every micro-batch from rebuilding the customer list.
    """
    records = _feed_records(pages, ["fetch_id"]).select(
        "fetch_id", "contactid", "versionnumber", stage(first_usable(EMAIL_SLOTS, None)).alias("email")
    )
    pairs = records.where(F.col("email").isNotNull()).join(known, "email").select(
        "fetch_id", "contactid", "versionnumber", "CustomerID", "email"
    )
    return start_stream(pairs.writeStream.format("parquet").option("checkpointLocation", checkpoint), trigger, out)

