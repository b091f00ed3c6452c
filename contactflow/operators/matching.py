"""Record-pair features, candidate pairs and a match model for contacts and customers.

Features are built-in column expressions over one contact version and one customer (with
its main-office addresses); the model is Spark ML's logistic regression, trained and
applied on executors. Candidate pairs come from equi-joins on exact keys (e-mail, phone
digits, name and postal code) between distinct (record, key) rows, so no key is compared
more than once per record and nothing outside a shared key is ever paired.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions.keys import email_key, name_key, phone_digits
from contactflow.functions.names import deletion_keys, fold, full_name, neighbours_swapped
from contactflow.functions.text import first_usable
from contactflow.operators.graph import join_splitting
from contactflow.session import cut_lineage
from contactflow.schemas import EMAIL_SLOTS, PHONE_SLOTS, RANKED_ATTRIBUTES

# An e-mail or phone used by this many contacts counts as shared.
SHARED_KEY_CONTACTS = 5

FEATURES = [
    "first_eq",
    "first_sim",
    "last_eq",
    "last_sim",
    "initial_eq",
    "email_eq",
    "phone_eq",
    "company_eq",
    "postal_eq",
    "city_eq",
    "contact_known",
    "customer_known",
]


def _non_null_array(cols: list) -> F.Column:
    return F.array_compact(F.array(*cols))


def contact_profile(latest: DataFrame) -> DataFrame:
    """Per contact (newest version): folded names, e-mail keys, phone digits, postal, city."""
    return latest.select(
        "contactid",
        fold("firstname").alias("c_first"),
        fold("lastname").alias("c_last"),
        _non_null_array([email_key(s) for s in EMAIL_SLOTS]).alias("c_emails"),
        _non_null_array([phone_digits(s) for s in PHONE_SLOTS]).alias("c_phones"),
        fold("company").alias("c_company"),
        first_usable(RANKED_ATTRIBUTES["zip"], None).alias("c_postal"),
        fold(first_usable(RANKED_ATTRIBUTES["city"], None)).alias("c_city"),
    )


def customer_profile(customers: DataFrame, flat: DataFrame) -> DataFrame:
    """Per customer: folded names, e-mail key, phone digits, company, main-office places."""
    offices = flat.groupBy("CustomerID").agg(
        F.array_compact(F.collect_set("PostalCode")).alias("s_postals"),
        F.array_compact(F.collect_set(fold("City"))).alias("s_cities"),
    )
    base = customers.select(
        "CustomerID",
        fold("FirstName").alias("s_first"),
        fold("LastName").alias("s_last"),
        email_key("EmailAddress").alias("s_email"),
        phone_digits("Phone").alias("s_phone"),
        fold("CompanyName").alias("s_company"),
    )
    return base.join(offices, "CustomerID", "left")


def _similarity(a: F.Column, b: F.Column) -> F.Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest > 0, 1 - F.levenshtein(a, b) / longest)


def pair_features(pairs: DataFrame, contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """``pairs`` (contactid, CustomerID, ...) with the FEATURES columns, missing parts as 0."""
    j = pairs.join(contacts.withColumn("__ck", F.lit(1.0)), "contactid", "left").join(
        customers.withColumn("__sk", F.lit(1.0)), "CustomerID", "left"
    )

    def flag(cond):
        return F.coalesce(cond.cast("double"), F.lit(0.0))

    feats = {
        "first_eq": flag(F.col("c_first") == F.col("s_first")),
        "first_sim": F.coalesce(_similarity(F.col("c_first"), F.col("s_first")), F.lit(0.0)),
        "last_eq": flag(F.col("c_last") == F.col("s_last")),
        "last_sim": F.coalesce(_similarity(F.col("c_last"), F.col("s_last")), F.lit(0.0)),
        "initial_eq": flag(F.substring("c_first", 1, 1) == F.substring("s_first", 1, 1)),
        "email_eq": flag(F.array_contains("c_emails", F.col("s_email"))),
        "phone_eq": flag(F.array_contains("c_phones", F.col("s_phone"))),
        "company_eq": flag(F.col("c_company") == F.col("s_company")),
        "postal_eq": flag(F.array_contains("s_postals", F.col("c_postal"))),
        "city_eq": flag(F.array_contains("s_cities", F.col("c_city"))),
        "contact_known": F.coalesce("__ck", F.lit(0.0)),
        "customer_known": F.coalesce("__sk", F.lit(0.0)),
    }
    return j.select(*pairs.columns, *[c.alias(n) for n, c in feats.items()])


def train_match_model(labelled: DataFrame, model_path: str, label: str = "is_match") -> PipelineModel:
    """Logistic regression on FEATURES, saved to ``model_path`` and returned as loaded from there.

    ``labelled`` carries the feature columns and ``label``. Scoring uses the saved model: it
    is what later runs apply, and unlike the freshly fitted one it holds no training
    summary tied to the session. The fit goes over the features several times, so they are worked out
    once and stored.
    """
    data = cut_lineage(labelled.select(*FEATURES, F.col(label).cast("double").alias("__label")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="__features"),
            LogisticRegression(featuresCol="__features", labelCol="__label", maxIter=100, regParam=0.01),
        ]
    )
    pipeline.fit(data).write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def score_pairs(model: PipelineModel, featured: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``score``, the model's probability that the pair is one person."""
    scored = model.transform(featured)
    return scored.select(*keep, vector_to_array("probability").getItem(1).alias("score"))


def exact_key_candidates(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Contact-customer pairs sharing a personal e-mail key or phone digits.

    A key that ``SHARED_KEY_CONTACTS`` or more contacts use, such as a front desk's mailbox,
    says little about a person. It proposes a pair only if the names agree too, so the number of
    pairs grows with the records and not with the square of a key's users.
    """

    def keyed(c_col, s_col):
        names = [F.col("c_first").alias("first"), F.col("c_last").alias("last")]
        c = contacts.select("contactid", *names, F.explode(c_col).alias("k")).distinct()
        s = customers.select("CustomerID", F.col("s_first").alias("first"), F.col("s_last").alias("last"), F.col(s_col).alias("k"))
        s = s.where(F.col("k").isNotNull()).distinct()
        shared = c.groupBy("k").agg(F.countDistinct("contactid").alias("users")).where(F.col("users") >= SHARED_KEY_CONTACTS)
        personal = join_splitting(c, shared, "k", "left_anti").join(s.select("CustomerID", "k"), "k")
        same_name = join_splitting(c, shared, "k", "left_semi").join(s, ["k", "first", "last"])
        return personal.select("contactid", "CustomerID").unionByName(same_name.select("contactid", "CustomerID"))

    return keyed("c_emails", "s_email").unionByName(keyed("c_phones", "s_phone"))


def name_postal_pairs(latest: DataFrame, flat: DataFrame) -> DataFrame:
    """Pairs whose name key and postal code agree (postal neither NULL nor 'Null')."""
    c = latest.select(
        "contactid", name_key("lastname", "firstname").alias("nk"), first_usable(RANKED_ATTRIBUTES["zip"]).alias("pc")
    )
    s = flat.select("CustomerID", name_key("LastName", "FirstName").alias("nk"), F.col("PostalCode").alias("pc"))
    ok = F.col("nk").isNotNull() & F.col("pc").isNotNull() & (F.col("pc") != "Null")
    return c.where(ok).distinct().join(s.where(ok).distinct(), ["nk", "pc"]).select("contactid", "CustomerID")


def similar_name_pairs(latest: DataFrame, customers: DataFrame, max_distance: int = 1) -> DataFrame:
    """Contact-customer pairs with similar but not identical names.

    Names are folded (case, diacritics, white space). Distinct names of each side are joined
    on their deletion keys, verified with Levenshtein distance, and only then expanded back
    to records, so a popular name is compared once, not once per record. Records are made distinct
    before that: pairs of popular names are many more than records and should not be shuffled.
    Two neighbouring letters in the wrong order count as one edit.
    """
    c = latest.select(
        "contactid",
        F.concat_ws(" ", "firstname", "lastname").alias("contact_name"),
        full_name("firstname", "lastname").alias("cn"),
    ).where(F.col("cn").isNotNull()).distinct()
    s = customers.select(
        "CustomerID",
        F.concat_ws(" ", "FirstName", "LastName").alias("customer_name"),
        full_name("FirstName", "LastName").alias("sn"),
    ).where(F.col("sn").isNotNull()).distinct()
    cn = c.select("cn").distinct().select("cn", F.explode(deletion_keys("cn", max_distance)).alias("k"))
    sn = s.select("sn").distinct().select("sn", F.explode(deletion_keys("sn", max_distance)).alias("k"))
    edits = F.levenshtein("cn", "sn")
    close = (
        cn.join(sn, "k")
        .select("cn", "sn")
        .distinct()
        .withColumn("name_distance", F.when((edits == 2) & neighbours_swapped("cn", "sn"), 1).otherwise(edits))
        .where(F.col("name_distance") <= max_distance)
    )
    pairs = c.join(close, "cn").join(s, "sn")
    raw_equal = F.lower(F.col("contact_name")) == F.lower(F.col("customer_name"))
    return pairs.where(~raw_equal).select("contactid", "CustomerID", "contact_name", "customer_name", "name_distance")


def one_to_one_links(candidates: DataFrame) -> DataFrame:
    """Of ``candidates`` (contactid, CustomerID, evidence), links that use no contact and no customer twice.

    The result is that of going through the pairs by falling evidence, then contactid, then CustomerID, and
    taking each pair whose contact and customer are both free. A pair that comes first for its contact and
    for its customer is taken whatever happens elsewhere, so each round takes all such pairs at once and
    drops the pairs of their contacts and customers. The first pair left is always one of them, so every round
    links; records that share a key with n on the smaller side need at most n rounds.
    """
    order = F.struct((-F.col("evidence")).alias("rank"), "contactid", "CustomerID")
    left, links = cut_lineage(candidates.select("contactid", "CustomerID", "evidence")), None
    while not left.isEmpty():
        by_contact, by_customer = (left.groupBy(side).agg(F.min(order).alias("pair")).select("pair.*") for side in ("contactid", "CustomerID"))
        taken = cut_lineage(by_contact.join(by_customer, ["contactid", "CustomerID", "rank"]))
        found = taken.select("contactid", "CustomerID", (-F.col("rank")).alias("evidence"))
        links = found if links is None else links.unionByName(found)
        for side in ("contactid", "CustomerID"):
            left = join_splitting(left, taken.select(side), side, "left_anti")
        left = cut_lineage(left.select("contactid", "CustomerID", "evidence"))
    return left if links is None else links
