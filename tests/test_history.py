import datetime as dt

import pytest
from pyspark.sql import functions as F

from contactflow.operators.versions import latest_versions
from contactflow.plans import history
from contactflow.sources.tables import read_table
from contactflow.sources.versioned import latest_version, read_version
from tests.oracle import assert_same_rows, data_dir

CASES = [
    (history.latest_contact_versions, history.LATEST_CONTACT_VERSIONS_SQL),
    (history.contact_history_intervals, history.CONTACT_HISTORY_INTERVALS_SQL),
    (history.consent_changes, history.CONSENT_CHANGES_SQL),
    (history.contact_changes_daily, history.CONTACT_CHANGES_DAILY_SQL),
    (history.callable_contacts_by_month, history.CALLABLE_CONTACTS_BY_MONTH_SQL),
    (history.do_not_call_list, history.DO_NOT_CALL_LIST_SQL),
    (history.suppressed_customers, history.SUPPRESSED_CUSTOMERS_SQL),
    (history.incremental_customer_extract, history.INCREMENTAL_CUSTOMER_EXTRACT_SQL),
    (history.contact_master_upsert, history.CONTACT_MASTER_UPSERT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, dataset, job, sql):
    d = data_dir(dataset)
    assert_same_rows(job(spark, d), sql, d)


def test_watermark_advances_and_restart_reuses_it(spark, scratch_dir):
    d = data_dir("sf0.01")
    customers = spark.read.parquet(f"{d}/db_customer.parquet")
    w0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    first, w1 = history.extract_changed_customers(spark, customers, scratch_dir, w0)
    assert first.count() > 0
    assert w1 > w0
    second, w2 = history.extract_changed_customers(spark, customers, scratch_dir, w0)
    assert second.count() == 0
    assert w2 == w1


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_second_run_reports_its_changes(spark, dataset):
    d = data_dir(dataset)
    assert assert_same_rows(history.ingest_contact_run(spark, d), history.INGEST_CONTACT_RUN_SQL, d)


def test_repeated_runs_add_nothing_and_their_order_does_not_matter(spark, scratch_dir):
    d = data_dir("odd")
    pages = {name: spark.read.parquet(f"{d}/{name}.parquet") for name in ("contact_pages", "contact_relisting")}

    def master(root, *names):
        for name in names:
            report = history.ingest_run(spark, f"{scratch_dir}/{root}", name, pages[name])
        newest = latest_version(spark, f"{scratch_dir}/{root}/master")
        rows = read_version(spark, f"{scratch_dir}/{root}/master", newest).select("contactid", "versionnumber").collect()
        return newest, sorted(map(tuple, rows)), {r.change for r in report.select("change").distinct().collect()}

    version, rows, _ = master("one", "contact_pages", "contact_relisting")
    again, same, changes = master("one", "contact_relisting", "contact_pages")
    assert (again, same) == (version, rows) and changes <= {"unchanged", "stale"}
    assert master("other", "contact_relisting", "contact_pages")[1] == rows


def test_newest_versions_shuffle_less_than_whole_records(spark):
    contacts = read_table(spark, data_dir("sf0.01"), "contacts")

    def shuffled_bytes(df):
        df.collect()
        node = df._jdf.queryExecution().executedPlan()
        while node.nodeName() != "Exchange":
            node = node.children().head()
        return node.metrics().apply("dataSize").value()

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        whole = contacts.groupBy("contactid").agg(F.max_by(F.struct(*contacts.columns), "versionnumber"))
        assert 0 < shuffled_bytes(latest_versions(contacts)) < 0.75 * shuffled_bytes(whole)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
