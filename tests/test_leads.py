import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contactflow.operators.joins import full_outer_join_spread
from contactflow.operators.packing import pack, unpack
from contactflow.plans import leads
from tests.oracle import assert_same_rows, data_dir

CASES = [
    (leads.normalized_contacts, leads.NORMALIZE_CONTACTS_SQL),
    (leads.flattened_customers, leads.FLATTEN_CUSTOMERS_SQL),
    (leads.merged_leads, leads.MERGE_LEADS_SQL),
    (leads.lead_overlap_counts, leads.LEAD_OVERLAP_COUNTS_SQL),
    (leads.preview_merged_leads, leads.PREVIEW_MERGED_LEADS_SQL),
    (leads.lead_source_mix, leads.LEAD_SOURCE_MIX_SQL),
    (leads.overlap_by_country, leads.OVERLAP_BY_COUNTRY_SQL),
    (leads.normalized_email_merge, leads.NORMALIZED_EMAIL_MERGE_SQL),
    (leads.leads_from_latest_versions, leads.LEADS_FROM_LATEST_VERSIONS_SQL),
    (leads.missed_case_matches, leads.MISSED_CASE_MATCHES_SQL),
    (leads.matched_leads, leads.MATCHED_LEADS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, dataset, job, sql):
    d = data_dir(dataset)
    assert_same_rows(job(spark, d), sql, d)


def test_merge_shuffles_each_list_once(spark):
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    keys = spark.range(2000).selectExpr("if(id % 7 = 0, null, cast(id % 900 as string)) k", "id v")
    left, right = keys.selectExpr("k lk", "v lv"), keys.where("v % 3 = 0").selectExpr("k rk", "v rv")
    for setting in settings:
        spark.conf.set(setting, "-1")
    try:
        spread = full_outer_join_spread(left, right, F.col("lk"), F.col("rk"))
        rows = spread.collect()
        plan = spread._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for setting in settings:
            spark.conf.unset(setting)
    assert Counter(rows) == Counter(left.join(right, F.col("lk") == F.col("rk"), "full_outer").collect())
    assert plan.count("ReusedExchange [") == 2


def test_wide_rows_cross_the_shuffle_with_one_text(spark, capsys):
    d = data_dir("sf0.01")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        leads.merged_leads(spark, d).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not [columns for columns in shuffled if "contact_firstname" in columns or "sales_FirstName" in columns]
    assert any("__left_texts" in columns for columns in shuffled)


def test_packed_texts_come_back_as_they_were(spark):
    texts = [None, "", " ", "null", '"', "\\", "a,b", "[1]", "\r\n", "\x00\x1f\x7f", "\u2028", "É\U0001f600", "1e400"]
    rows = spark.createDataFrame([(i, text, texts[-1 - i]) for i, text in enumerate(texts)], "id int, a string, `b.c` string")
    back = unpack(rows.select("id", pack(["a", "b.c"]).alias("p")), {"p": ["a", "b.c"]})
    assert back.columns == rows.columns and back.collect() == rows.collect()
    assert unpack(rows.selectExpr("cast(null as string) p").limit(1), {"p": ["a", "b.c"]}).collect() == [(None, None)]
