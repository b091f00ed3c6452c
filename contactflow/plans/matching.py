"""Matching jobs: a learned match model, scored candidate pairs, and similar names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.keys import name_key, phone_digits
from contactflow.functions.text import first_usable, stage
from contactflow.operators import matching as m
from contactflow.operators.contacts import normalize_contacts
from contactflow.operators.graph import join_splitting
from contactflow.operators.versions import latest_versions
from contactflow.plans.insights import (
    NAME_POSTAL_CANDIDATES_SQL, PHONE_DIGIT_MATCHES_SQL, SHARED_MAILBOXES_SQL, name_postal_candidates, phone_digit_matches, shared_mailboxes,
)
from contactflow.plans.leads import MERGE_LEADS_SQL, NORMALIZED_EMAIL_MERGE_SQL, flattened_customers, normalized_contacts
from contactflow.session import work_dir
from contactflow.schemas import EMAIL_SLOTS, MISSING_VALUE, PHONE_SLOTS, RANKED_ATTRIBUTES
from contactflow.sources.tables import read_table

HOLDOUT_MODULUS = 5
MATCH_THRESHOLD = 0.5


# Contact fields the match features and candidate rules read.
PROFILE_FIELDS = ["firstname", "lastname", "company", *EMAIL_SLOTS, *PHONE_SLOTS, *RANKED_ATTRIBUTES["zip"], *RANKED_ATTRIBUTES["city"]]


def _latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest version of each contact, stored because training, candidates and scoring each read it."""
    path = work_dir(spark, "latest_contacts")
    latest_versions(read_table(spark, source_dir, "contacts"), PROFILE_FIELDS).write.parquet(path)
    return spark.read.parquet(path)


def _profiles(spark: SparkSession, source_dir: str, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    customers = read_table(spark, source_dir, "db_customer")
    flat = flattened_customers(spark, source_dir)
    return m.contact_profile(latest), m.customer_profile(customers, flat)


def lead_match_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on reviewed pairs (label_id mod 5 != 0) and score the held-out ones."""
    contacts, customers = _profiles(spark, source_dir, _latest(spark, source_dir))
    labels = read_table(spark, source_dir, "match_labels").select("label_id", "contactid", "CustomerID", "is_match")
    featured = m.pair_features(labels, contacts, customers)
    held_out = F.pmod(F.col("label_id"), F.lit(HOLDOUT_MODULUS)) == 0
    model = m.train_match_model(featured.where(~held_out), work_dir(spark, "match_model"))
    scored = m.score_pairs(model, featured.where(held_out), ["label_id"])
    return scored.select("label_id", "score", (F.col("score") >= MATCH_THRESHOLD).alias("predicted"))


def lead_match_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate contact-customer pairs scored by the model trained on all reviews; likely matches kept."""
    latest = _latest(spark, source_dir)
    contacts, customers = _profiles(spark, source_dir, latest)
    labels = read_table(spark, source_dir, "match_labels").select("contactid", "CustomerID", "is_match")
    model = m.train_match_model(m.pair_features(labels, contacts, customers), work_dir(spark, "match_model"))
    candidates = (
        m.exact_key_candidates(contacts, customers)
        .unionByName(m.name_postal_pairs(latest, flattened_customers(spark, source_dir)))
        .distinct()
    )
    scored = m.score_pairs(model, m.pair_features(candidates, contacts, customers), ["contactid", "CustomerID"])
    return scored.where(F.col("score") >= MATCH_THRESHOLD)


def similar_name_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact-customer pairs whose folded names are within edit distance 1 but not identical."""
    latest = latest_versions(read_table(spark, source_dir, "contacts"), ["firstname", "lastname"])
    return m.similar_name_pairs(latest, read_table(spark, source_dir, "db_customer"))


MATCH_RULES = ["exact_email", "folded_email", "phone", "name_postal"]


def _rule_keys(keys: dict) -> F.Column:
    """(rule, key) of every rule under which a record has a key."""
    found = F.array(*[F.struct(F.lit(rule).alias("rule"), key.alias("key")) for rule, key in keys.items()])
    return F.inline(F.filter(found, lambda k: k["key"].isNotNull()))


def evaluate_match_rules(labels: DataFrame, contacts: DataFrame, customers: DataFrame, flat: DataFrame) -> DataFrame:
    """How often each rule pairs a contact and a customer that reviewers call the same person, or not.

    Two records are paired by a rule if they share its key: the e-mail as staged, the e-mail in lower case,
    the phone's digits, or name and postal code. Only reviewed records are given keys, and every
    label is looked up once for all rules. ``flat`` holds the customers with their main-office addresses.
    """
    reviewed = contacts.join(labels.select("contactid").distinct(), "contactid", "left_semi")
    listed = normalize_contacts(reviewed)
    email = stage("emailaddress")
    by_list = listed.select("contactid", _rule_keys({"exact_email": email, "folded_email": F.lower(email), "phone": phone_digits("phone")}))
    postal = lambda code: F.when(code != MISSING_VALUE, code)
    named = lambda last, first, code: F.to_json(F.when(name_key(last, first).isNotNull() & postal(code).isNotNull(), F.array(name_key(last, first), code)))
    newest = latest_versions(reviewed, ["lastname", "firstname", *RANKED_ATTRIBUTES["zip"]])
    by_name = newest.select("contactid", _rule_keys({"name_postal": named("lastname", "firstname", first_usable(RANKED_ATTRIBUTES["zip"]))}))

    wanted = labels.select("CustomerID").distinct()
    email = stage("EmailAddress")
    offices = flat.join(wanted, "CustomerID", "left_semi").select("CustomerID", _rule_keys(
        {"exact_email": email, "folded_email": F.lower(email), "name_postal": named("LastName", "FirstName", F.col("PostalCode"))}
    ))
    phones = customers.join(wanted, "CustomerID", "left_semi").select("CustomerID", _rule_keys({"phone": phone_digits("Phone")}))

    sides = labels.select("label_id", "contactid", "CustomerID", "is_match").join(by_list.unionByName(by_name).distinct(), "contactid")
    hits = sides.join(offices.unionByName(phones).distinct(), ["CustomerID", "rule", "key"]).select("label_id", "is_match", "rule").distinct()
    found = hits.groupBy("rule").agg(F.count_if("is_match").alias("right"), F.count_if(~F.col("is_match")).alias("wrong"))
    matches = labels.agg(F.count_if("is_match").alias("matches")).select("matches", F.explode(F.array(*map(F.lit, MATCH_RULES))).alias("rule"))
    right, wrong = (F.coalesce(c, F.lit(0)).cast("long") for c in ("right", "wrong"))
    counted = matches.join(found, "rule", "left").select(
        "rule", right.alias("true_positives"), wrong.alias("false_positives"), (F.col("matches") - right).alias("false_negatives")
    )
    share = lambda other: F.try_divide("true_positives", F.col("true_positives") + F.col(other))
    return counted.select("*", share("false_positives").alias("precision"), share("false_negatives").alias("recall"))


def match_rule_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision and recall of each matching rule against the reviewers' verdicts."""
    tables = (read_table(spark, source_dir, name) for name in ("match_labels", "contacts", "db_customer"))
    return evaluate_match_rules(*tables, flattened_customers(spark, source_dir))


def _personal_email_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contacts and customers with the same e-mail in lower case, unless it is missing or a shared mailbox."""
    email = lambda column: F.lower(stage(column)).alias("email")
    contacts = normalized_contacts(spark, source_dir).select("contactid", email("emailaddress")).where(F.col("email") != MISSING_VALUE.lower())
    personal = join_splitting(contacts.distinct(), shared_mailboxes(spark, source_dir).select("email"), "email", "left_anti")
    return personal.join(flattened_customers(spark, source_dir).select("CustomerID", email("EmailAddress")), "email").select("contactid", "CustomerID")


def contact_customer_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """One customer at most for each contact and the other way round, the pairs with most evidence first.

    Evidence counts the ways in which a pair agrees: a personal e-mail, a phone number, or name and postal code.
    """
    ways = [_personal_email_pairs, phone_digit_matches, name_postal_candidates]
    pairs = [way(spark, source_dir).select("contactid", "CustomerID").where("contactid is not null and CustomerID is not null").distinct() for way in ways]
    evidence = F.count(F.lit(1)).cast("int").alias("evidence")
    return m.one_to_one_links(reduce(DataFrame.unionByName, pairs).groupBy("contactid", "CustomerID").agg(evidence))


_IDS = "contact_contactid AS contactid, sales_CustomerID AS CustomerID"
_RULE_PAIRS = {
    "exact_email": f"SELECT {_IDS} FROM ({MERGE_LEADS_SQL})",
    "folded_email": f"SELECT {_IDS} FROM ({NORMALIZED_EMAIL_MERGE_SQL})",
    "phone": f"SELECT contactid, CustomerID FROM ({PHONE_DIGIT_MATCHES_SQL})",
    "name_postal": NAME_POSTAL_CANDIDATES_SQL,
}
# The pairs that links are chosen from, in the order in which they are chosen.
LINK_CANDIDATES_SQL = f"""
WITH e AS (SELECT {_IDS} FROM ({NORMALIZED_EMAIL_MERGE_SQL}) WHERE lower(contact_emailaddress) <> 'null'
           AND lower(contact_emailaddress) NOT IN (SELECT email FROM ({SHARED_MAILBOXES_SQL})))
SELECT contactid, CustomerID, count(*) AS evidence
FROM (SELECT DISTINCT * FROM e UNION ALL SELECT DISTINCT * FROM ({_RULE_PAIRS["phone"]}) UNION ALL SELECT DISTINCT * FROM ({NAME_POSTAL_CANDIDATES_SQL}))
WHERE contactid IS NOT NULL AND CustomerID IS NOT NULL GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2
"""
MATCH_RULE_EVALUATION_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, tp AS true_positives, fp AS false_positives, n - tp AS false_negatives,
  tp / nullif(tp + fp, 0) AS precision, tp / nullif(n, 0) AS recall
FROM (SELECT count(*) FILTER (WHERE is_match AND p.contactid IS NOT NULL) AS tp,
        count(*) FILTER (WHERE NOT is_match AND p.contactid IS NOT NULL) AS fp, count(*) FILTER (WHERE is_match) AS n
      FROM match_labels l LEFT JOIN (SELECT DISTINCT * FROM ({pairs})) p ON l.contactid = p.contactid AND l.CustomerID = p.CustomerID)"""
    for rule, pairs in _RULE_PAIRS.items()
)
