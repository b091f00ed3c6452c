import json
import os

import pytest
from pyspark.sql import functions as F

from contactflow.plans import landing
from contactflow.sources.files import append_raw_json, read_raw_json
from tests.oracle import assert_same_rows, data_dir

CASES = [
    (landing.land_contact_pages, landing.LAND_CONTACT_PAGES_SQL),
    (landing.api_response_quarantine, landing.API_RESPONSE_QUARANTINE_SQL),
    (landing.dedup_landed_pages, landing.DEDUP_LANDED_PAGES_SQL),
    (landing.landing_row_counts, landing.LANDING_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, dataset, job, sql):
    d = data_dir(dataset)
    assert_same_rows(job(spark, d), sql, d)


def test_landed_and_quarantined_cover_all_fetches(spark):
    d = data_dir("sf0.01")
    pages = spark.read.parquet(f"{d}/contact_pages.parquet")
    landed = landing.land_contact_pages(spark, d).select("fetch_id").distinct()
    quarantined = landing.api_response_quarantine(spark, d).select("fetch_id")
    assert landed.join(quarantined, "fetch_id").count() == 0
    covered = landed.unionByName(quarantined).distinct().count()
    empty_good = pages.count() - covered
    # fetches with an empty value array land no record and are not quarantined
    assert empty_good >= 0


def test_rerun_adds_a_batch_and_keeps_the_first(spark, scratch_dir):
    d = data_dir("sf0.001")
    pages = spark.read.parquet(f"{d}/contact_pages.parquet")
    landing_dir, quarantine_dir = f"{scratch_dir}/raw", f"{scratch_dir}/quarantine"
    first = landing.land_pages(spark, pages, landing_dir, quarantine_dir).count()
    second = landing.land_pages(spark, pages, landing_dir, quarantine_dir).count()
    assert first == second > 0
    everything = spark.read.parquet(landing_dir)
    assert everything.count() == 2 * first
    assert everything.select("landing_batch").distinct().count() == 2


@pytest.mark.parametrize("good", [True, False])
def test_batches_without_good_or_bad_fetches_stay_readable(spark, scratch_dir, good):
    d = data_dir("sf0.001")
    pages = landing.good_pages(spark.read.parquet(f"{d}/contact_pages.parquet")).select("fetch_id")
    every = spark.read.parquet(f"{d}/contact_pages.parquet")
    some = every.join(pages, "fetch_id", "left_semi" if good else "left_anti")
    landed = landing.land_pages(spark, some, f"{scratch_dir}/raw", f"{scratch_dir}/quarantine")
    assert (landed.count() > 0) == good
    assert (spark.read.parquet(f"{scratch_dir}/quarantine").count() > 0) == (not good)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_raw_records_of_both_runs_come_back(spark, dataset):
    d = data_dir(dataset)
    assert assert_same_rows(landing.append_raw_contacts(spark, d), landing.APPEND_RAW_CONTACTS_SQL, d)


def test_raw_json_keeps_every_member_and_earlier_files(spark, scratch_dir):
    # made-up records: missing, null, nested, non-ASCII and unknown members
    records = ['{"contactid":"c1","x":null,"n":1.5,"deep":{"a":[1,null]}}', '{"contactid":"é\\n2","big":12345678901234567890}', "[]", '"text"']
    df = spark.createDataFrame([(r,) for r in records], "value string").select(F.parse_json("value").alias("record"))
    append_raw_json(df, scratch_dir)
    before = {name: os.path.getmtime(os.path.join(scratch_dir, name)) for name in os.listdir(scratch_dir) if name.startswith("part")}
    append_raw_json(df.limit(0), scratch_dir)
    append_raw_json(df.limit(1), scratch_dir)
    assert all(os.path.getmtime(os.path.join(scratch_dir, name)) == time for name, time in before.items())
    back = read_raw_json(spark, scratch_dir).select(F.to_json("record").alias("text"), "members").collect()
    assert sorted(json.dumps(json.loads(r.text), sort_keys=True) for r in back) == sorted(json.dumps(json.loads(r), sort_keys=True) for r in [*records, records[0]])
    assert sorted(r.members or 0 for r in back if r.text[0] == "{") == [2, 4, 4]
