import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from contactflow.operators.pages import unwrap_records
from contactflow.plans.history import CONTACT_MASTER_UPSERT_SQL
from contactflow.plans.landing import API_RESPONSE_QUARANTINE_SQL, LAND_CONTACT_PAGES_SQL
from contactflow.plans.leads import flattened_customers
from contactflow.streaming import feeds, jobs, lead_list
from tests.oracle import assert_same_rows, data_dir

CASES = [
    (jobs.stream_contact_landing, jobs.STREAM_CONTACT_LANDING_SQL),
    (jobs.stream_contact_upsert, CONTACT_MASTER_UPSERT_SQL),
    (jobs.stream_dedup_feed_records, jobs.STREAM_DEDUP_FEED_RECORDS_SQL),
    (jobs.stream_hourly_fetch_counts, jobs.STREAM_HOURLY_FETCH_COUNTS_SQL),
    (jobs.stream_late_record_counts, jobs.STREAM_LATE_RECORD_COUNTS_SQL),
    (jobs.stream_consent_change_alerts, jobs.STREAM_CONSENT_CHANGE_ALERTS_SQL),
    (jobs.stream_lead_list, jobs.STREAM_LEAD_LIST_SQL),
    (jobs.stream_leads_enrichment, jobs.STREAM_LEADS_ENRICHMENT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_result_matches_sql(spark, dataset, job, sql):
    d = data_dir(dataset)
    assert_same_rows(job(spark, d), sql, d)


def test_pages_in_a_folder_of_part_files(spark, scratch_dir):
    d = data_dir("odd")
    for table in ("contact_pages", "db_customer", "db_customer_address", "db_address"):
        spark.read.parquet(f"{d}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    for job in (jobs.stream_contact_landing, jobs.stream_hourly_fetch_counts, jobs.stream_leads_enrichment):
        rows, expected = job(spark, scratch_dir), job(spark, d)
        assert expected.count() == rows.count() > 0
        assert rows.exceptAll(expected).count() == 0


def _split_pages(spark, d, folder, parts):
    """Write the responses as ``parts`` files ordered by fetch time; returns their paths."""
    pages = spark.read.parquet(f"{d}/contact_pages.parquet").withColumn(
        "__part", F.ntile(parts).over(Window.orderBy("fetched_at", "fetch_id"))
    )
    staging = os.path.join(folder, "staging")
    pages.write.partitionBy("__part").parquet(staging)
    files = []
    for k in range(1, parts + 1):
        part_dir = os.path.join(staging, f"__part={k}")
        files += [(k, os.path.join(part_dir, f)) for f in sorted(os.listdir(part_dir)) if f.endswith(".parquet")]
    return files


def test_landing_survives_restarts_without_loss_or_repeats(spark, scratch_dir):
    d = data_dir("sf0.01")
    files = _split_pages(spark, d, scratch_dir, 4)
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    landing, quarantine, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "quarantine", "ckpt"))
    for i, chunk in enumerate([files[:2], files[2:], []]):
        for k, f in chunk:
            os.link(f, os.path.join(incoming, f"part{k}-{os.path.basename(f)}"))
        q = feeds.landing_stream(
            feeds.read_pages_stream(spark, incoming, files_per_batch=1), landing, quarantine, ckpt, {"availableNow": True}
        )
        q.awaitTermination()
        assert q.exception() is None
    landed = spark.read.parquet(landing).drop("batch_id")
    assert_same_rows(landed, LAND_CONTACT_PAGES_SQL, d)
    assert_same_rows(spark.read.parquet(quarantine).drop("batch_id"), API_RESPONSE_QUARANTINE_SQL, d)
    assert spark.read.parquet(landing).select("batch_id").distinct().count() >= 3


def test_replayed_batch_replaces_its_output(spark, scratch_dir):
    d = data_dir("sf0.001")
    pages = spark.read.parquet(f"{d}/contact_pages.parquet")
    write = feeds._batch_writer(os.path.join(scratch_dir, "out"))
    write(pages, 0)
    write(pages, 0)
    assert spark.read.parquet(os.path.join(scratch_dir, "out")).count() == pages.count()


def test_upsert_log_compacts_to_the_same_master(spark, scratch_dir):
    from contactflow.operators import master as master_ops

    d = data_dir("sf0.01")
    master, log, ckpt = (os.path.join(scratch_dir, x) for x in ("master", "log", "ckpt"))
    snapshot = master_ops.as_master_rows(spark.read.parquet(f"{d}/contacts.parquet"), "snapshot")
    master_ops.upsert(spark, master, snapshot, 0)
    files = _split_pages(spark, d, scratch_dir, 3)
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    for i, (k, f) in enumerate(files):
        os.link(f, os.path.join(incoming, f"part{k}-{i}.parquet"))
        q = feeds.upsert_stream(feeds.read_pages_stream(spark, incoming), log, ckpt, {"availableNow": True})
        q.awaitTermination()
    before = master_ops.current(spark, master, log)
    assert_same_rows(before, CONTACT_MASTER_UPSERT_SQL, d)
    master_ops.compact(spark, master, log)
    master_ops.compact(spark, master, log)
    assert_same_rows(master_ops.current(spark, master), CONTACT_MASTER_UPSERT_SQL, d)


def test_consent_alerts_with_batches_out_of_order(spark, scratch_dir):
    d = data_dir("sf0.01")
    history = os.path.join(scratch_dir, "history")
    feeds.bucket_history(spark.read.parquet(f"{d}/contacts.parquet"), history, buckets=8)
    files = _split_pages(spark, d, scratch_dir, 3)
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    root, ckpt = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "ckpt")
    for i, (k, f) in enumerate(reversed(files)):
        os.link(f, os.path.join(incoming, f"b{i}-part{k}.parquet"))
        q = feeds.consent_alert_stream(spark, feeds.read_pages_stream(spark, incoming), history, root, ckpt, {"availableNow": True}, buckets=8)
        q.awaitTermination()
        assert q.exception() is None
    assert_same_rows(feeds.current_alerts(spark, root), jobs.STREAM_CONSENT_CHANGE_ALERTS_SQL, d)


def test_repeated_fetch_is_not_emitted_again_but_an_earlier_one_corrects(spark, scratch_dir):
    incoming, out, ckpt = (os.path.join(scratch_dir, x) for x in ("incoming", "out", "ckpt"))
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/contact_pages.parquet")
    written = []
    for shift, ids in [(0, 0), (1, 1_000_000), (-1, 2_000_000)]:
        moved = pages.withColumn("fetched_at", F.col("fetched_at") + F.make_dt_interval(F.lit(shift))).withColumn("fetch_id", F.col("fetch_id") + ids)
        moved.coalesce(1).write.mode("append").parquet(incoming)
        feeds.dedup_stream(feeds.read_pages_stream(spark, incoming), out, ckpt, {"availableNow": True}).awaitTermination()
        written.append(spark.read.parquet(out).count())
    assert written[0] > 0
    assert written[1] == written[0]
    assert written[2] == 2 * written[0]


@pytest.mark.parametrize("order", [1, -1])
def test_lead_list_is_the_same_in_any_order_and_after_restarts(spark, scratch_dir, order):
    d = data_dir("sf0.01")
    files = [f for _, f in _split_pages(spark, d, scratch_dir, 4)][::order]
    incoming, root = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "list")
    os.makedirs(incoming)
    customers = lead_list.lead_customers(flattened_customers(spark, d))
    contacts = spark.read.parquet(f"{d}/contacts.parquet")
    lead_list.apply_contacts(spark, root, contacts, customers, lead_list.SNAPSHOT)
    for files_now in (files[:1], files[1:3], files[3:]):
        for f in files_now:
            os.link(f, os.path.join(incoming, f"{files.index(f)}.parquet"))
        q = lead_list.lead_list_stream(spark, feeds.read_pages_stream(spark, incoming, files_per_batch=1), customers, root, f"{scratch_dir}/ckpt", {"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
    assert_same_rows(lead_list.current_leads(spark, root), jobs.STREAM_LEAD_LIST_SQL, d)
    # A batch that is repeated after it was committed leaves the list as it is.
    again = unwrap_records(spark.read.parquet(files[3]))
    lead_list.apply_contacts(spark, root, again, customers, 3)
    assert_same_rows(lead_list.current_leads(spark, root), jobs.STREAM_LEAD_LIST_SQL, d)
    assert_same_rows(spark.read.parquet(f"{root}/quarantine").drop("batch_id"), API_RESPONSE_QUARANTINE_SQL, d)
