import glob
import gzip
import os

import pytest

from contactflow.operators.leads import lead_changes
from contactflow.plans import leads, runs
from contactflow.sources.files import write_json_lines
from contactflow.sources.tables import read_table
from tests.oracle import assert_same_rows, data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_consolidation_run_returns_the_merged_list(spark, dataset):
    d = data_dir(dataset)
    assert_same_rows(runs.consolidate_leads_run(spark, d), leads.MERGE_LEADS_SQL, d)


def test_rerun_replaces_outputs_and_reports_counts(spark, scratch_dir):
    d = data_dir("sf0.001")
    sales = {name: read_table(spark, d, t) for name, t in runs.SALES_TABLES.items()}
    contacts = read_table(spark, d, "contacts")
    first, r1 = runs.run_consolidation(spark, scratch_dir, "r1", contacts, sales)
    n1 = first.count()
    second, r2 = runs.run_consolidation(spark, scratch_dir, "r1", contacts, sales)
    assert second.count() == n1 == r2.merged_rows
    assert r1 == r2
    assert r2.matched_rows <= r2.merged_rows
    other, _ = runs.run_consolidation(spark, scratch_dir, "r2", contacts, sales)
    assert other.count() == n1
    assert sorted(os.listdir(os.path.join(scratch_dir, "merged"))) == ["r1-leads", "r2-leads"]
    counts = leads.lead_overlap_counts(spark, d).first()
    assert (counts.contact_rows, counts.customer_rows, counts.merged_rows, counts.matched_rows) == (
        r2.contact_rows,
        r2.customer_rows,
        r2.merged_rows,
        r2.matched_rows,
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stage_round_trip(spark, dataset):
    d = data_dir(dataset)
    assert_same_rows(runs.csv_stage_round_trip(spark, d), runs.CSV_STAGE_ROUND_TRIP_SQL, d)


def test_export_refuses_existing_folder(spark, scratch_dir):
    d = data_dir("odd")
    df = read_table(spark, d, "db_customer")
    target = os.path.join(scratch_dir, "export")
    back, n = runs.export_table(spark, df, target)
    assert n == df.count() == back.count()
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        runs.export_table(spark, df, target)
    assert sorted(os.listdir(target)) == before
    assert_same_rows(back, runs.EXPORT_CUSTOMER_TABLE_SQL, d)


def test_snapshot_counts(spark):
    d = data_dir("odd")
    assert_same_rows(runs.snapshot_sales_tables(spark, d), runs.SNAPSHOT_SALES_TABLES_SQL, d)


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


def test_each_step_replaces_only_its_own_output(spark, scratch_dir):
    d = data_dir("odd")
    sales = {name: read_table(spark, d, t) for name, t in runs.SALES_TABLES.items()}
    for run_id in ("a*", "a?"):
        _, report = runs.run_consolidation(spark, scratch_dir, run_id, read_table(spark, d, "contacts"), sales)
    paths = runs.run_paths(scratch_dir, "a*")
    assert all(path.endswith((".gz", ".crc", "_SUCCESS")) for path in _files(scratch_dir))
    rows = {"normalize": report.contact_rows, "flatten": report.customer_rows, "merge": (report.merged_rows, report.matched_rows)}
    for step, output in [("normalize", "donations"), ("flatten", "sales"), ("merge", "leads")]:
        before = _files(scratch_dir)
        assert runs.STEPS[step](spark, scratch_dir, "a*") == rows[step]
        changed = {path for path, _ in before.items() ^ _files(scratch_dir).items()}
        assert changed and all(path.startswith(paths[output] + "/") for path in changed)
    assert_same_rows(runs.run_leads(spark, scratch_dir, "a*"), leads.MERGE_LEADS_SQL, d)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_lists_of_a_run_match_sql(spark, dataset):
    d = data_dir(dataset)
    assert_same_rows(runs.normalize_contacts_run(spark, d), leads.NORMALIZE_CONTACTS_SQL, d)
    assert_same_rows(runs.flatten_customers_run(spark, d), leads.FLATTEN_CUSTOMERS_SQL, d)


def test_lead_changes_follow_their_laws(spark):
    d = data_dir("odd")
    merged, newest = leads.merged_leads(spark, d), leads.leads_from_latest_versions(spark, d)
    assert lead_changes(merged, merged).count() == 0
    there = {tuple(r) for r in lead_changes(merged, newest).collect()}
    back = {tuple(r) for r in lead_changes(newest, merged).collect()}
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    assert there == {(contact, customer, other[change], after, before) for contact, customer, change, before, after in back}
    # Rows that swap a value with a missing one, or occur once more, are changes.
    columns = ", ".join(f"cast(null as {t}) {c}" for c, t in merged.dtypes if c not in ("contact_city", "contact_state"))
    one, other, twice = (spark.sql(f"select {columns}, {two}").select(*merged.columns) for two in ("'x' contact_city, null contact_state", "null contact_city, 'x' contact_state", "'x' contact_city, null contact_state"))
    assert [r.change for r in lead_changes(one, other).collect()] == ["changed"]
    assert [(r.rows_before, r.rows_after) for r in lead_changes(one, one.union(twice)).collect()] == [(1, 2)]


def test_packed_files_are_smaller_than_the_fastest_gzip(spark, scratch_dir):
    contacts = read_table(spark, data_dir("sf0.01"), "contacts").coalesce(1)
    write_json_lines(contacts, f"{scratch_dir}/contacts", packed=True)
    (path,) = glob.glob(f"{scratch_dir}/contacts/*.json.gz")
    with open(path, "rb") as packed:
        data = packed.read()
    assert len(data) < 0.9 * len(gzip.compress(gzip.decompress(data), 1))
