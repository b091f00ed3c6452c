"""Hand-built rows for the rules that are easy to get wrong (all values made up for the tests)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from contactflow.operators.contacts import normalize_contacts
from contactflow.operators.customers import flatten_customers
from contactflow.operators.joins import full_outer_join_spread
from contactflow.operators.leads import merge_leads, overlap_counts
from contactflow.schemas import CONTACT_FIELDS, CONTACT_SCHEMA


def contacts(spark, rows):
    full = []
    for r in rows:
        base = {c: None for c in CONTACT_FIELDS}
        base.update({"contactid": "c", "donotphone": False})
        base.update(r)
        full.append(tuple(base[c] for c in CONTACT_FIELDS))
    return spark.createDataFrame(full, CONTACT_SCHEMA)


def one(df, col):
    return [r[col] for r in df.collect()]


def test_consent_unknown_or_true_is_dropped(spark):
    df = contacts(spark, [{"contactid": "a", "donotphone": True}, {"contactid": "b", "donotphone": None}, {"contactid": "c"}])
    assert one(normalize_contacts(df), "contactid") == ["c"]


def test_consent_as_text_only_lower_case_false_passes(spark):
    df = spark.createDataFrame([("a", "False"), ("b", "false"), ("c", None)], "contactid string, donotphone string")
    assert one(normalize_contacts(df), "contactid") == ["b"]


@pytest.mark.parametrize(
    "slots,expected",
    [
        (("a@x", "b@x", "c@x"), "a@x"),
        (("", None, "c@x"), "c@x"),
        ((" ", "b@x", None), " "),
        ((None, "", None), "Null"),
    ],
)
def test_first_usable_email(spark, slots, expected):
    df = contacts(spark, [dict(zip(["emailaddress1", "emailaddress2", "emailaddress3"], slots))])
    assert one(normalize_contacts(df), "emailaddress") == [expected]


def test_zero_postal_code_is_usable_and_parts_mix_slots(spark):
    df = contacts(
        spark,
        [{"address1_postalcode": "0", "address2_postalcode": "02139", "address1_line1": "1 Elm", "address2_line2": "Unit 9", "address3_city": "Oslo"}],
    )
    row = normalize_contacts(df).first()
    assert (row.zip, row.address, row.city) == ("0", "1 Elm,Unit 9", "Oslo")


def test_missing_lines_give_the_sentinel(spark):
    df = contacts(spark, [{"contactid": "a", "address1_line1": "1 Elm"}, {"contactid": "b"}])
    assert sorted(one(normalize_contacts(df), "address")) == ["1 Elm,Null", "Null,Null"]


def test_repeated_ids_keep_one_row_each_and_null_ids_keep_values(spark):
    df = contacts(spark, [{"contactid": "a", "emailaddress1": "x@x"}, {"contactid": "a", "emailaddress1": "y@x"}, {"contactid": None, "emailaddress1": "a@x"}])
    out = normalize_contacts(df).collect()
    assert sorted((r.contactid or "", r.emailaddress) for r in out) == [("", "a@x"), ("a", "x@x"), ("a", "y@x")]


def test_no_consenting_row_gives_empty_result(spark):
    df = contacts(spark, [{"donotphone": True}])
    assert normalize_contacts(df).count() == 0


def test_missing_field_becomes_null_column(spark):
    df = spark.createDataFrame([("a", False, "e@x")], "contactid string, donotphone boolean, emailaddress2 string")
    assert normalize_contacts(df).first().emailaddress == "e@x"


def customers_tables(spark, bridge_rows, address_rows):
    cust = spark.createDataFrame(
        [(1, "A", "B", "a@x", "555"), (2, "C", "D", None, "556")], "CustomerID long, FirstName string, LastName string, EmailAddress string, Phone string"
    ).select("*", F.lit(None).cast("string").alias("Title"), F.lit("Co").alias("CompanyName"), F.current_timestamp().alias("ModifiedDate"))
    bridge = spark.createDataFrame(bridge_rows, "CustomerID long, AddressID long, AddressType string")
    addr = spark.createDataFrame(
        address_rows,
        "AddressID long, AddressLine1 string, AddressLine2 string, City string, StateProvince string, PostalCode string, CountryRegion string",
    )
    return cust, bridge, addr


def test_customer_flattening_rules(spark):
    cust, bridge, addr = customers_tables(
        spark,
        [(1, 10, "Main Office"), (1, 11, " Main Office\t"), (2, 12, "main office"), (2, 13, "Shipping"), (3, 10, "Main Office"), (1, 99, "Main Office")],
        [(10, "1 Elm", "Floor 2", "Oslo", "S", "0150", "NO"), (11, "2 Elm", None, "Oslo", "S", "0151", "NO")],
    )
    out = flatten_customers(cust, bridge, addr).collect()
    by = Counter((r.CustomerID, r.Address, r.City) for r in out)
    assert by == Counter({(1, "1 Elm,Floor 2", "Oslo"): 1, (1, "2 Elm", "Oslo"): 1, (1, "", None): 1, (2, "", None): 1})


def merged_counts(spark, contact_emails, customer_emails, **kw):
    c = contacts(spark, [{"contactid": f"c{i}", "emailaddress1": e} for i, e in enumerate(contact_emails)])
    cust = spark.createDataFrame(
        [(i, e) for i, e in enumerate(customer_emails)], "CustomerID long, EmailAddress string"
    ).select("*", *[F.lit(None).cast("string").alias(n) for n in ["Title", "FirstName", "LastName", "CompanyName", "City", "StateProvince", "PostalCode", "CountryRegion", "Phone", "Address"]], F.current_timestamp().alias("ModifiedDate"), F.lit("true").alias("isSalesLT"))
    merged = merge_leads(normalize_contacts(c), cust, **kw)
    matched = merged.where(F.col("contact_emailaddress").isNotNull() & F.col("sales_EmailAddress").isNotNull()).count()
    if not kw:
        counts = overlap_counts(normalize_contacts(c), cust).first()
        assert (counts.merged_rows, counts.matched_rows) == (merged.count(), matched)
    return merged.count(), matched


@pytest.mark.parametrize(
    "c,s,expected",
    [
        (["a@x"], ["a@x"], (1, 1)),
        (["A@X"], ["a@x"], (2, 0)),
        (["a@x", "a@x"], ["a@x"] * 3, (6, 6)),
        ([None], [None], (2, 0)),
        ([None, None], ["Null"], (2, 2)),
        ([" a@x "], ["a@x"], (1, 1)),
        ([" "], [""], (2, 0)),
    ],
)
def test_merge_rules(spark, c, s, expected):
    assert merged_counts(spark, c, s) == expected


def test_case_insensitive_merge_pairs_case_variants(spark):
    assert merged_counts(spark, ["A@X", "Null"], ["a@x", "null"], case_insensitive=True) == (2, 2)


def test_hot_key_grid_equals_plain_join(spark):
    # made-up keys: one hot key on both sides, one hot only on the left, cold and NULL keys
    left = spark.createDataFrame(
        [("hot", i) for i in range(40)] + [("lonely", i) for i in range(25)] + [("k1", 1), ("k1", 1), ("k2", 2), (None, 3), (None, 4)],
        "lk string, lv int",
    )
    right = spark.createDataFrame(
        [("hot", i) for i in range(7)] + [("k1", 10), ("k3", 30), (None, 40), ("only_right", 50)] + [("rhot", i) for i in range(30)],
        "rk string, rv int",
    )
    plain = left.join(right, left.lk == right.rk, "full_outer")
    spread = full_outer_join_spread(left, right, F.col("lk"), F.col("rk"))
    assert Counter(map(tuple, spread.collect())) == Counter(map(tuple, plain.collect()))


def test_normalisation_has_no_shuffle_and_no_python(spark):
    df = contacts(spark, [{"contactid": "a"}])
    plan = normalize_contacts(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_flattening_keeps_every_customer(spark):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    customers = spark.read.parquet(f"{d}/db_customer.parquet")
    flat = flatten_customers(customers, spark.read.parquet(f"{d}/db_customer_address.parquet"), spark.read.parquet(f"{d}/db_address.parquet"))
    assert flat.select("CustomerID").distinct().count() == customers.select("CustomerID").distinct().count()
    assert flat.count() >= customers.count()


def test_normalisation_keeps_one_row_per_consenting_record(spark):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    contacts_df = spark.read.parquet(f"{d}/contacts.parquet")
    assert normalize_contacts(contacts_df).count() == contacts_df.where(F.col("donotphone") == F.lit(False)).count()


def test_hot_keys_are_split_in_all_three_joins(spark, scratch_dir):
    # made-up keys: on either side one key with a partner and one without hold most rows
    def hot(side, n):
        keys = F.when(F.col("id") % 3 == 0, F.lit("shared")).when(F.col("id") % 3 == 1, F.lit(side)).otherwise(F.col("id").cast("string"))
        spark.range(0, n, 1, 16).select(keys.alias(side + "k"), F.col("id").alias(side + "v")).write.parquet(f"{scratch_dir}/{side}")
        return spark.read.parquet(f"{scratch_dir}/{side}")

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.files.maxPartitionBytes": "32k", "spark.sql.shuffle.partitions": "50",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = full_outer_join_spread(hot("l", 9000), hot("r", 3000), F.col("lk"), F.col("rk"))
        assert len(joined.collect()) == 3000 * 1000 + 1000 + 3000 + 2000 + 1000
        plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert plan.count("SortMergeJoin(skew=true)") == 3
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)

