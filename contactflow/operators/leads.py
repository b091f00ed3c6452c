"""Merging the two lists on e-mail, and the counts reported about the merge.

The counts (list sizes, matched pairs, source mix, overlap per country) follow from
per-key row counts alone: a key with ``c`` contact rows and ``s`` customer rows yields
``c*s`` merged rows when both are positive and ``c + s`` unmatched rows otherwise. Those
jobs therefore aggregate each list by key (partial aggregation before the shuffle) and
join the two small count tables, instead of building the merged list itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions.text import stage
from contactflow.operators.customers import stage_strings
from contactflow.operators.joins import full_outer_join_spread
from contactflow.schemas import CONTACT_PREFIX, MERGED_LEAD_COLUMNS, SALES_PREFIX


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(prefix + c) for c in df.columns])


def merge_leads(contacts: DataFrame, customers: DataFrame, case_insensitive: bool = False) -> DataFrame:
    """Normalised contacts and flattened customers side by side where e-mails are equal.

    Both lists are staged first (text trimmed of code points 0-32, '' as NULL). Matching is
    exact and many-to-many; with ``case_insensitive`` e-mails are compared lower-cased.
    Unmatched rows of both sides are kept with the other side NULL. Columns carry the
    prefixes ``contact_`` and ``sales_``.
    """
    left = prefixed(stage_strings(contacts), CONTACT_PREFIX)
    right = prefixed(stage_strings(customers), SALES_PREFIX)
    lk, rk = F.col(CONTACT_PREFIX + "emailaddress"), F.col(SALES_PREFIX + "EmailAddress")
    if case_insensitive:
        lk, rk = F.lower(lk), F.lower(rk)
    merged = full_outer_join_spread(left, right, lk, rk)
    return merged.select(*MERGED_LEAD_COLUMNS)


LEAD_KEY = [CONTACT_PREFIX + "contactid", SALES_PREFIX + "CustomerID"]


def lead_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Leads (contact and customer id, either may be NULL) whose rows differ between two merged lists.

    ``change`` is 'added', 'removed' or 'changed'; ``rows_before`` and ``rows_after`` count the lead's
    rows. Rows are compared as multisets through two sums of 64-bit fingerprints per lead, so each
    list crosses the shuffle once, as a few numbers per lead and task.
    """

    def fingerprints(df: DataFrame, sign: int) -> DataFrame:
        # A NULL leaves Spark's hash as it was, so each value goes with a mark of whether it is there.
        values = [part for c in MERGED_LEAD_COLUMNS for part in (F.col(c), F.col(c).isNull())]
        prints = [(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") * sign).cast("decimal(38,0)").alias(f"print{seed}") for seed in (0, 1)]
        return df.select(*LEAD_KEY, *prints, F.lit(int(sign < 0)).alias("old"), F.lit(int(sign > 0)).alias("new"))

    rows = fingerprints(before, -1).unionByName(fingerprints(after, 1))
    leads = rows.groupBy(*LEAD_KEY).agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"), F.sum("print0").alias("print0"), F.sum("print1").alias("print1")
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    differs = (F.col("rows_before") != F.col("rows_after")) | (F.col("print0") != 0) | (F.col("print1") != 0)
    return leads.where(differs).select(*LEAD_KEY, change.alias("change"), "rows_before", "rows_after")


def _key_counts(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per staged e-mail: contact rows (total, with id) and customer rows (total, with id).

    NULL e-mails form a group on each side that never meets the other side's NULL group.
    """
    c = (
        contacts.select(stage("emailaddress").alias("k"), "contactid")
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("cc"), F.count("contactid").alias("cc_id"))
    )
    s = (
        customers.select(stage("EmailAddress").alias("k"), "CustomerID")
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("sc"), F.count("CustomerID").alias("sc_id"))
    )
    return c.join(s, "k", "full_outer")


def overlap_counts(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: contact_rows, customer_rows, merged_rows and matched_rows of the merge."""
    kc = _key_counts(contacts, customers)
    cc, sc = F.coalesce("cc", F.lit(0)), F.coalesce("sc", F.lit(0))
    matched = (cc > 0) & (sc > 0)
    return kc.agg(
        F.sum(cc).cast("bigint").alias("contact_rows"),
        F.sum(sc).cast("bigint").alias("customer_rows"),
        F.sum(F.when(matched, cc * sc).otherwise(cc + sc)).cast("bigint").alias("merged_rows"),
        F.sum(F.when(matched, cc * sc).otherwise(0)).cast("bigint").alias("matched_rows"),
    ).select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["contact_rows", "customer_rows", "merged_rows", "matched_rows"]])


def source_mix(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Merged rows by kind: 'both', 'contact_only', 'customer_only' (kinds that occur)."""
    kc = _key_counts(contacts, customers)
    cc, cci = F.coalesce("cc", F.lit(0)), F.coalesce("cc_id", F.lit(0))
    sc, sci = F.coalesce("sc", F.lit(0)), F.coalesce("sc_id", F.lit(0))
    matched = (cc > 0) & (sc > 0)
    totals = kc.agg(
        F.sum(F.when(matched, cci * sci).otherwise(0)).alias("both"),
        F.sum(F.when(matched, cci * (sc - sci)).otherwise(cci)).alias("contact_only"),
        F.sum(F.when(matched, (cc - cci) * sci).otherwise(sci)).alias("customer_only"),
    )
    kinds = F.array(
        *[F.struct(F.lit(k).alias("kind"), F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("rows")) for k in ["both", "contact_only", "customer_only"]]
    )
    return totals.select(F.inline(kinds)).where(F.col("rows") > 0)


def overlap_by_country(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per staged contact country: merged rows with a contact side, and those also matched."""
    c = (
        contacts.select(stage("emailaddress").alias("k"), stage("country").alias("country"), "contactid")
        .groupBy("k", "country")
        .agg(F.count("contactid").alias("cc_id"))
    )
    s = (
        customers.select(stage("EmailAddress").alias("k"), "CustomerID")
        .where(F.col("k").isNotNull())
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("sc"), F.count("CustomerID").alias("sc_id"))
    )
    j = c.join(s, "k", "left")
    sc, sci = F.coalesce("sc", F.lit(0)), F.coalesce("sc_id", F.lit(0))
    return (
        j.groupBy("country")
        .agg(
            F.sum(F.when(sc > 0, F.col("cc_id") * sc).otherwise(F.col("cc_id"))).cast("bigint").alias("contact_rows"),
            F.sum(F.col("cc_id") * sci).cast("bigint").alias("matched_rows"),
        )
        .where(F.col("contact_rows") > 0)
    )


def preview_order(df: DataFrame, first: list[str], limit: int = 20) -> DataFrame:
    """First ``limit`` rows sorted by ``first`` then every other column, ascending, NULLs first.

    Spark plans this as a per-partition top-k followed by a merge of the partial results.
    """
    rest = [c for c in df.columns if c not in first]
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in first + rest]).limit(limit)


def matched_filter(merged: DataFrame) -> DataFrame:
    """Merged rows that pair a contact with a customer (both e-mails present).

    Over the merge this filter turns the full outer join into an inner join, which
    Catalyst applies by itself.
    """
    return merged.where(F.col(CONTACT_PREFIX + "emailaddress").isNotNull() & F.col(SALES_PREFIX + "EmailAddress").isNotNull())
