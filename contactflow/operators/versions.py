"""Versioned contact records: newest version, validity intervals, consent changes.

``contacts`` holds one row per landed record version; rows equal in (contactid,
versionnumber) are copies of the same version. Choosing the newest version is an
aggregation (``max_by``), which Spark combines map-side before the shuffle. The history
operators collapse copies first, then find each version's neighbours with
:func:`contactflow.operators.sequence.with_neighbours`, which never needs all versions of a
contact in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.operators.packing import pack, text_columns, unpack
from contactflow.operators.sequence import with_neighbours


def latest_versions(
    df: DataFrame, columns: list[str] | None = None, key: str = "contactid", version: str = "versionnumber"
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (copies are interchangeable).

    Rows with a NULL key are dropped. ``modifiedon`` plays no part, so a late-landed older
    version never replaces a newer one. Pass the ``columns`` the caller needs: fields
    packed into the ``max_by`` struct cannot be pruned from the scan afterwards. Its text columns cross the
    shuffle as one value.
    """
    if columns is not None:
        df = df.select(*dict.fromkeys([key, version, *columns]))
    texts = [c for c in text_columns(df) if c != key]
    others = [c for c in df.columns if c != key and c not in texts]
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in others], pack(texts).alias("__texts")), F.col(version)).alias("__best")
    # The key comes from the grouping, so that what follows per key needs no further shuffle.
    newest = df.where(F.col(key).isNotNull()).groupBy(key).agg(best).select(
        F.col(f"`{key}`"), *[F.col("__best").getField(c).alias(c) for c in [*others, "__texts"]]
    )
    return unpack(newest, {"__texts": texts}).select(*[F.col(f"`{c}`") for c in df.columns])


def distinct_versions(df: DataFrame, columns: list[str]) -> DataFrame:
    """Collapse copies: one row per (contactid, versionnumber) carrying ``columns``."""
    extra = [c for c in columns if c not in ("contactid", "versionnumber")]
    return df.groupBy("contactid", "versionnumber").agg(*[F.min(c).alias(c) for c in extra])


def history_intervals(df: DataFrame) -> DataFrame:
    """Validity interval of every version: from its modifiedon to the next version's."""
    versions = with_neighbours(distinct_versions(df, ["modifiedon"]), "contactid", "versionnumber", ["modifiedon"])
    return versions.select(
        "contactid",
        "versionnumber",
        F.col("modifiedon").alias("valid_from"),
        F.col("next_modifiedon").alias("valid_to"),
        F.col("next_versionnumber").isNull().alias("is_current"),
    )


def consent_changes(df: DataFrame) -> DataFrame:
    """Versions whose donotphone differs from the previous version's (NULL is a value)."""
    versions = with_neighbours(
        distinct_versions(df, ["modifiedon", "donotphone"]), "contactid", "versionnumber", ["donotphone"]
    )
    return versions.where(
        F.col("prev_versionnumber").isNotNull() & ~F.col("prev_donotphone").eqNullSafe(F.col("donotphone"))
    ).select(
        "contactid",
        "versionnumber",
        F.col("modifiedon").alias("changed_at"),
        F.col("prev_donotphone").alias("old_donotphone"),
        F.col("donotphone").alias("new_donotphone"),
    )


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: str) -> F.Column:
    """Start of the UTC hour of a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def daily_changes(df: DataFrame) -> DataFrame:
    """Per UTC day of modifiedon: distinct versions and distinct contacts changed."""
    versions = distinct_versions(df, ["modifiedon"]).where(F.col("modifiedon").isNotNull())
    return versions.groupBy(utc_day("modifiedon").alias("day")).agg(
        F.count(F.lit(1)).alias("versions"), F.countDistinct("contactid").alias("contacts")
    )


def consent_by_month(df: DataFrame) -> DataFrame:
    """Contacts known at the end of each UTC month with changes, by their phone consent then.

    A contact counts with the greatest version modified until then, also in months in which it doesn't
    change. So each contact adds to the months in which it gets a greater version than before, and takes its
    former consent away there; running totals over the months give the state. A contact has at most
    one row a month when its rows meet, and the totals run over one row a month.
    """
    month = F.trunc(utc_day("modifiedon"), "month").alias("month")
    newest = df.where(F.col("contactid").isNotNull() & F.col("modifiedon").isNotNull()).groupBy("contactid", month).agg(
        F.max(F.struct("versionnumber", "donotphone")).alias("newest")
    )
    earlier = Window.partitionBy("contactid").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    steps = newest.withColumn("replaced", F.max("newest").over(earlier))
    taking_effect = steps.where(F.col("replaced").isNull() | (F.col("newest.versionnumber") > F.col("replaced.versionnumber")))

    def change(consent) -> F.Column:
        was = F.col("replaced").isNotNull() & consent(F.col("replaced.donotphone"))
        return F.sum(consent(F.col("newest.donotphone")).cast("long") - was.cast("long"))

    kinds = {
        "contacts": lambda refuses: F.lit(True),
        "callable": lambda refuses: refuses.eqNullSafe(F.lit(False)),
        "refusing": lambda refuses: refuses.eqNullSafe(F.lit(True)),
        "unknown": lambda refuses: refuses.isNull(),
    }
    changes = taking_effect.groupBy("month").agg(*[change(consent).alias(kind) for kind, consent in kinds.items()])
    months = newest.select("month").distinct().join(changes, "month", "left")
    until = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("month", *[F.coalesce(F.sum(kind).over(until), F.lit(0)).alias(kind) for kind in kinds])
