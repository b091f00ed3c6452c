import math

import pytest
from pyspark.sql import functions as F

from contactflow.plans import insights
from tests.oracle import assert_same_rows, data_dir, duck

CASES = [
    (insights.top_companies_by_contacts, insights.TOP_COMPANIES_BY_CONTACTS_SQL),
    (insights.email_domain_counts, insights.EMAIL_DOMAIN_COUNTS_SQL),
    (insights.shared_mailboxes, insights.SHARED_MAILBOXES_SQL),
    (insights.customers_per_city, insights.CUSTOMERS_PER_CITY_SQL),
    (insights.phone_digit_matches, insights.PHONE_DIGIT_MATCHES_SQL),
    (insights.name_postal_candidates, insights.NAME_POSTAL_CANDIDATES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, dataset, job, sql):
    d = data_dir(dataset)
    assert_same_rows(job(spark, d), sql, d)


def test_approx_distinct_emails_within_five_percent(spark):
    d = data_dir("sf0.1")
    got = {r.source: r.distinct_emails for r in insights.approx_distinct_emails(spark, d).collect()}
    con = duck(d)
    exact_c = con.execute(
        "SELECT count(DISTINCT e) FROM (SELECT NULLIF(lower(trim(x)), '') e FROM contacts, "
        "unnest([emailaddress1, emailaddress2, emailaddress3]) t(x)) WHERE e IS NOT NULL"
    ).fetchone()[0]
    exact_s = con.execute("SELECT count(DISTINCT NULLIF(lower(trim(EmailAddress)), '')) FROM db_customer").fetchone()[0]
    assert abs(got["contacts"] - exact_c) <= 0.05 * exact_c
    assert abs(got["customers"] - exact_s) <= 0.05 * exact_s


def test_company_size_quantiles_within_rank_bound(spark):
    d = data_dir("sf0.1")
    sizes = sorted(
        r[0]
        for r in duck(d)
        .execute("SELECT count(DISTINCT contactid) FROM contacts WHERE company IS NOT NULL GROUP BY company")
        .fetchall()
    )
    n = len(sizes)
    for row in insights.approx_company_size_quantiles(spark, d).collect():
        exact_rank = math.ceil(row.quantile * n)
        lo = max(1, exact_rank - math.ceil(0.01 * n))
        hi = min(n, exact_rank + math.ceil(0.01 * n))
        assert sizes[lo - 1] <= row.contacts <= sizes[hi - 1]


def test_sample_is_reproducible_and_near_one_percent(spark):
    d = data_dir("sf0.1")
    a = insights.stratified_contact_sample(spark, d)
    b = insights.stratified_contact_sample(spark, d)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    strata = {r.country: r["count"] for r in insights.normalized_contacts(spark, d).groupBy("country").count().collect()}
    got = {r.country: r["count"] for r in a.groupBy("country").count().collect()}
    for country, n in strata.items():
        k = got.get(country, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert a.where(F.col("contactid").isNull()).count() == 0


def test_sample_does_not_depend_on_the_file_splits(spark):
    d = data_dir("sf0.1")
    whole = sorted(map(str, insights.stratified_contact_sample(spark, d).collect()))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "300k")
    try:
        assert sorted(map(str, insights.stratified_contact_sample(spark, d).collect())) == whole
    finally:
        spark.conf.set(setting, before)
