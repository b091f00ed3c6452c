"""Data-quality profiles and checks of the raw contact and sales tables.

Column-wise profiles unpivot the columns into (column, value) rows and aggregate in two
levels: first by (column, value), which collapses repeated values map-side, then by
column. A value held by a large share of the rows (a shared mailbox) therefore costs one
row per map task, not one per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions.text import chosen_slot, is_blank, is_substantive, is_usable, trim_control
from contactflow.schemas import CONTACT_FIELDS, EMAIL_SLOTS, MAIN_OFFICE, PHONE_SLOTS, RANKED_ATTRIBUTES


def unpivot(df: DataFrame, columns: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per input row and column: the column's name and its value as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("string").alias(value)) for c in columns])
    return df.select(F.inline(pairs))


def column_profile(df: DataFrame, columns: list[str] = CONTACT_FIELDS) -> DataFrame:
    """Per column: rows, NULLs, '' values, blank values, the word 'Null', distinct values."""
    per_value = unpivot(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(v == "", F.col("n")).otherwise(0)).cast("bigint").alias("empties"),
        F.sum(F.when(is_blank(v), F.col("n")).otherwise(0)).cast("bigint").alias("blanks"),
        F.sum(F.when(v == "Null", F.col("n")).otherwise(0)).cast("bigint").alias("null_words"),
        F.count(v).cast("bigint").alias("distinct_values"),
    )


def slot_usage(df: DataFrame) -> DataFrame:
    """Per ranked attribute and slot (0 = none usable): the number of records choosing it."""
    pairs = F.array(
        *[F.struct(F.lit(a).alias("attribute"), chosen_slot(slots).alias("slot")) for a, slots in RANKED_ATTRIBUTES.items()]
    )
    return df.select(F.inline(pairs)).groupBy("attribute", "slot").agg(F.count(F.lit(1)).alias("rows"))


# Whole-value patterns of the creation-time text formats.
CREATEDON_FORMATS = {
    "iso": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z",
    "us": r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z",
}


def createdon_formats(df: DataFrame) -> DataFrame:
    c = F.col("createdon")
    fmt = F.when(c.isNull(), F.lit("null"))
    for name, pattern in CREATEDON_FORMATS.items():
        fmt = fmt.when(c.rlike(pattern), F.lit(name))
    return df.groupBy(fmt.otherwise(F.lit("other")).alias("format")).agg(F.count(F.lit(1)).alias("rows"))


def record_quarantine(df: DataFrame) -> DataFrame:
    """Contact records the lead list cannot fully use, with the reasons in check order."""
    any_email = F.lit(False)
    for s in EMAIL_SLOTS:
        any_email = any_email | is_usable(s)
    any_phone = F.lit(False)
    for s in PHONE_SLOTS:
        any_phone = any_phone | is_usable(s)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("donotphone").isNull(), F.lit("consent_unknown")),
            F.when(~any_email, F.lit("no_email")),
            F.when(~any_phone, F.lit("no_phone")),
        )
    )
    return df.select("contactid", "versionnumber", reasons.alias("reasons")).where(F.size("reasons") > 0)


def unreachable(latest: DataFrame) -> DataFrame:
    """Current records with no substantive e-mail and no substantive phone."""
    reachable = F.lit(False)
    for s in EMAIL_SLOTS + PHONE_SLOTS:
        reachable = reachable | is_substantive(s)
    return latest.where(~reachable).select("contactid", "versionnumber", "donotphone")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Groups of rows equal in every column, with their size (only groups of two or more)."""
    return (
        df.groupBy(*[F.col(f"`{c}`") for c in df.columns])
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("contactid", "versionnumber", "copies")
    )


def address_type_variants(bridge: DataFrame) -> DataFrame:
    accepted = F.coalesce(trim_control("AddressType") == F.lit(MAIN_OFFICE), F.lit(False))
    return bridge.groupBy(F.col("AddressType").alias("address_type")).agg(
        F.count(F.lit(1)).alias("rows"), F.first(accepted).alias("accepted")
    )


def orphan_bridge_rows(customers: DataFrame, bridge: DataFrame, addresses: DataFrame) -> DataFrame:
    """Bridge rows naming a customer or an address that does not exist."""
    cust = customers.select("CustomerID").distinct().withColumn("__c", F.lit(True))
    addr = addresses.select("AddressID").distinct().withColumn("__a", F.lit(True))
    j = bridge.select("CustomerID", "AddressID", "AddressType").join(cust, "CustomerID", "left").join(addr, "AddressID", "left")
    return j.select(
        "CustomerID",
        "AddressID",
        "AddressType",
        F.col("__c").isNull().alias("missing_customer"),
        F.col("__a").isNull().alias("missing_address"),
    ).where(F.col("missing_customer") | F.col("missing_address"))


def customers_without_main_office(customers: DataFrame, bridge: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customers left without a main-office address, and whether a near-miss spelling exists."""
    addr = addresses.select("AddressID").distinct().withColumn("__a", F.lit(True))
    t = trim_control("AddressType")
    rows = bridge.join(addr, "AddressID", "left").select(
        "CustomerID",
        ((t == F.lit(MAIN_OFFICE)) & F.col("__a").isNotNull()).alias("counted"),
        (F.lower(t) == F.lit(MAIN_OFFICE.lower())).alias("loose"),
    )
    per_customer = rows.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("bridge_rows"),
        F.coalesce(F.max("counted"), F.lit(False)).alias("has_counted"),
        F.coalesce(F.max(F.col("loose") & ~F.col("counted")), F.lit(False)).alias("near_miss"),
    )
    return (
        customers.select("CustomerID")
        .join(per_customer, "CustomerID", "left")
        .where(~F.coalesce(F.col("has_counted"), F.lit(False)))
        .select(
            "CustomerID",
            F.coalesce("bridge_rows", F.lit(0)).cast("bigint").alias("bridge_rows"),
            F.coalesce("near_miss", F.lit(False)).alias("near_miss"),
        )
    )
