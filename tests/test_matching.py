import re

import pytest
from pyspark.sql import functions as F

from contactflow.functions.names import ACCENTED, PLAIN, deletion_keys, fold
from contactflow.operators.matching import one_to_one_links, similar_name_pairs
from contactflow.plans import matching
from tests.oracle import assert_same_rows, data_dir, duck


def auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("dataset", ["sf0.1"])
def test_classifier_meets_quality_bound(spark, dataset):
    d = data_dir(dataset)
    out = matching.lead_match_classifier(spark, d)
    labels = spark.read.parquet(f"{d}/match_labels.parquet")
    rows = out.join(labels, "label_id").select("score", "predicted", "is_match").collect()
    assert len(rows) == labels.where(F.pmod("label_id", F.lit(5)) == 0).count()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert auc([(r.score, r.is_match) for r in rows]) >= 0.85
    assert sum(r.predicted == r.is_match for r in rows) / len(rows) >= 0.85


def test_scoring_keeps_likely_pairs(spark):
    d = data_dir("sf0.01")
    scored = matching.lead_match_scoring(spark, d)
    assert scored.count() > 0
    assert scored.where(F.col("score") < 0.5).count() == 0
    assert scored.select("contactid", "CustomerID").distinct().count() == scored.count()


def test_fold_table_is_pairwise():
    assert len(ACCENTED) == len(PLAIN)


def test_fold_and_deletion_keys(spark):
    # made-up names for the test
    df = spark.createDataFrame([("  Łukasz   NORDSTRÖM ",), ("Straße",)], "n string")
    assert [r[0] for r in df.select(fold("n")).collect()] == ["lukasz nordstrom", "strasse"]
    keys = df.select(deletion_keys(F.lit("abc"))).first()[0]
    assert sorted(keys) == ["ab", "abc", "ac", "bc"]
    deeper = df.select(deletion_keys(F.lit("abc"), 2)).first()[0]
    assert sorted(deeper) == ["a", "ab", "abc", "ac", "b", "bc", "c"]


def test_similar_names_equal_brute_force(spark):
    from contactflow.functions.names import full_name
    from contactflow.operators.versions import latest_versions

    d = data_dir("sf0.01")
    got = matching.similar_name_pairs(spark, d).select("contactid", "CustomerID", "name_distance")
    c = latest_versions(spark.read.parquet(f"{d}/contacts.parquet")).select(
        "contactid", full_name("firstname", "lastname").alias("cn"), F.lower(F.concat_ws(" ", "firstname", "lastname")).alias("cr")
    ).where(F.col("cn").isNotNull())
    s = spark.read.parquet(f"{d}/db_customer.parquet").select(
        "CustomerID", full_name("FirstName", "LastName").alias("sn"), F.lower(F.concat_ws(" ", "FirstName", "LastName")).alias("sr")
    ).where(F.col("sn").isNotNull())
    # brute force over every pair of the small test tables
    near = c.crossJoin(s).withColumn("edits", F.levenshtein("cn", "sn")).where((F.col("edits") <= 2) & (F.col("cr") != F.col("sr")))
    expected = {
        (row.contactid, row.CustomerID, 1 if row.edits == 2 else row.edits)
        for row in near.collect()
        if row.edits <= 1 or swapped(row.cn, row.sn)
    }
    assert expected
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def swapped(one, other):
    return any(one[:i] + one[i + 1] + one[i] + one[i + 2 :] == other for i in range(len(one) - 1))


def test_swapped_letters_are_similar(spark):
    # made-up names for the test
    contacts = spark.createDataFrame([("c1", "Jhon", "Smith"), ("c2", "Jnoh", "Smith"), ("c3", "A", "B")], "contactid string, firstname string, lastname string")
    customers = spark.createDataFrame([(1, "John", "Smith"), (2, "B", "A")], "CustomerID int, FirstName string, LastName string")
    pairs = similar_name_pairs(contacts, customers).select("contactid", "CustomerID", "name_distance").collect()
    assert [tuple(row) for row in pairs] == [("c1", 1, 1)]


def test_pairs_of_similar_names_are_not_shuffled(spark):
    plan = matching.similar_name_pairs(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Aggregate", plan[: plan.index("Join")])


def test_scoring_reads_stored_contacts(spark):
    files = matching.lead_match_scoring(spark, data_dir("sf0.01")).inputFiles()
    assert any("latest_contacts" in file for file in files) and not any("contacts.parquet" in file for file in files)


def test_scoring_after_an_observed_write_in_the_same_session(spark, scratch_dir):
    from pyspark.sql import Observation

    obs = Observation("rows_before_scoring")
    spark.range(10).observe(obs, F.count(F.lit(1)).alias("n")).write.parquet(f"{scratch_dir}/observed")
    assert obs.get["n"] == 10
    assert matching.lead_match_scoring(spark, data_dir("sf0.01")).count() > 0


def test_shared_mailbox_proposes_only_equal_names(spark):
    from contactflow.operators.matching import exact_key_candidates

    # made-up people: six share a mailbox, one of them under the customer's name; one has their own address
    people = [(f"c{i}", f"first{i}", "last", ["desk@example.com"], []) for i in range(6)] + [("c9", None, None, ["own@example.com"], [])]
    contacts = spark.createDataFrame(people, "contactid string, c_first string, c_last string, c_emails array<string>, c_phones array<string>")
    customers = spark.createDataFrame(
        [(1, "first3", "last", "desk@example.com", None), (2, "other", "name", "own@example.com", None)],
        "CustomerID long, s_first string, s_last string, s_email string, s_phone string",
    )
    assert sorted(map(tuple, exact_key_candidates(contacts, customers).collect())) == [("c3", 1), ("c9", 2)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_match_rules_against_reviews(spark, dataset):
    d = data_dir(dataset)
    result = matching.match_rule_evaluation(spark, d)
    assert assert_same_rows(result, matching.MATCH_RULE_EVALUATION_SQL, d) == 4
    assert result.selectExpr("true_positives + false_negatives").distinct().count() == 1


def first_free(pairs):
    """Go through the pairs in order and link those whose contact and customer are both free."""
    contacts, customers, links = set(), set(), set()
    for contact, customer, evidence in pairs:
        if contact not in contacts and customer not in customers:
            contacts.add(contact)
            customers.add(customer)
            links.add((contact, customer, evidence))
    return links


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_links_are_those_of_going_through_the_pairs_in_order(spark, dataset):
    d = data_dir(dataset)
    pairs = duck(d).execute(matching.LINK_CANDIDATES_SQL).fetchall()
    got = [tuple(r) for r in matching.contact_customer_links(spark, d).collect()]
    assert len(got) == len(set(got)) and set(got) == first_free(pairs)
    assert 0 < len(got) < len(pairs)


def test_links_in_a_group_that_shares_a_key(spark):
    pairs = [(f"c{i}", j, 1) for i in range(5) for j in range(4)] + [("c9", 0, 2), ("c4", 7, 3)]
    got = one_to_one_links(spark.createDataFrame(pairs, "contactid string, CustomerID bigint, evidence int"))
    assert {tuple(r) for r in got.collect()} == first_free(sorted(pairs, key=lambda p: (-p[2], p[0], p[1])))
    assert one_to_one_links(spark.createDataFrame([], "contactid string, CustomerID bigint, evidence int")).count() == 0
