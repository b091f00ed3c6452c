"""Contact master table: newest version per contact, fed by snapshots and the change feed.

The master is kept as numbered versions (:mod:`contactflow.sources.versioned`) plus an
optional change log of feed rows written by the streaming upsert, one partition per
micro-batch. The current master is the newest row per contact over the latest version
and the log; :func:`compact` folds the log into a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.session import path_exists
from contactflow.sources.versioned import latest_version, read_version, write_version

MASTER_COLUMNS = ["contactid", "versionnumber", "modifiedon", "donotphone", "emailaddress1", "telephone1", "source"]
_SOURCE_RANK = {"snapshot": 0, "feed": 1}


def as_master_rows(records: DataFrame, source: str) -> DataFrame:
    """Records shaped as master rows from ``source``; rows without id or version are ignored."""
    return records.where(F.col("contactid").isNotNull() & F.col("versionnumber").isNotNull()).select(
        *MASTER_COLUMNS[:-1], F.lit(source).alias("source")
    )


def newest_per_contact(rows: DataFrame) -> DataFrame:
    """One row per contactid: greatest versionnumber; on a tie the feed beats the snapshot.

    An aggregation (``max_by``), so each map task sends one row per contact to the shuffle.
    """
    rank = F.when(F.col("source") == "feed", F.lit(_SOURCE_RANK["feed"])).otherwise(F.lit(_SOURCE_RANK["snapshot"]))
    order = F.struct(F.col("versionnumber"), rank)
    best = F.max_by(F.struct(*MASTER_COLUMNS), order).alias("__b")
    return rows.groupBy("contactid").agg(best).select(*[F.col("__b").getField(c).alias(c) for c in MASTER_COLUMNS])


def upsert(spark: SparkSession, master_root: str, updates: DataFrame, batch_id: int) -> DataFrame:
    """Apply ``updates`` (master-shaped rows) as version ``batch_id`` of the master table.

    The new version is computed from the latest version below ``batch_id``, so replaying a
    batch, or rerunning it after a stop, writes the same version again.
    """
    base = latest_version(spark, master_root, before=batch_id)
    rows = updates if base is None else read_version(spark, master_root, base).unionByName(updates)
    write_version(newest_per_contact(rows), master_root, batch_id)
    return read_version(spark, master_root, batch_id)


def current(spark: SparkSession, master_root: str, log_root: str | None = None) -> DataFrame:
    """The current master: newest row per contact over the latest version and the change log."""
    base = read_version(spark, master_root, latest_version(spark, master_root))
    if log_root is None:
        return base
    log = read_log(spark, log_root)
    if log is None:
        return base
    return newest_per_contact(base.unionByName(log))


def read_log(spark: SparkSession, log_root: str) -> DataFrame | None:
    if not path_exists(spark, log_root):
        return None
    return spark.read.parquet(log_root).select(*MASTER_COLUMNS)


def compact(spark: SparkSession, master_root: str, log_root: str) -> int:
    """Write the current master (version + log) as the next version; returns its number.

    The log is left in place: it holds only rows the new version already contains, so
    reading version + log still gives the same master and a repeated compaction is harmless.
    """
    version = (latest_version(spark, master_root) or 0) + 1
    write_version(current(spark, master_root, log_root), master_root, version)
    return version
