"""From raw documents to training shards: clean, de-duplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that go on. ``run`` writes
every stage's result under the shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.contamination import find_passages
from contactflow.llm.line_rules import judge_lines
from contactflow.llm.mixing import mix_sources
from contactflow.llm.near_duplicates import near_duplicate_components
from contactflow.llm.sharding import shard_documents
from contactflow.llm.storage import stored
from contactflow.sources.tables import read_table

# Column that tells rows apart while a stage decides on them.
KEY = "__row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that only equal rows share, since a ``doc_id`` may be null or repeat."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", "source", "text"))


def clean_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of low quality, and the failing lines of the others."""
    # A plain filter on the verdict would be pushed below it, and every text judged again.
    kept = F.filter(F.array("quality"), lambda quality: quality["kept"])
    # The other columns travel as one, so that none of them can clash with the verdict.
    others = F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")]).alias("others")
    judged = judge_lines(docs.select(others, "text")).select("others", F.explode(kept).alias("quality"))
    text = F.col("quality.clean_text").alias("text")
    return judged.select("others.*", text, F.length(text).cast("long").alias("n_chars")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest key."""
    keyed = _keyed(docs)
    first = near_duplicate_components(keyed, KEY).where(F.col(KEY) == F.col("component_id")).select(KEY)
    return keyed.join(stored(first.distinct(), "kept-documents"), KEY, "left_semi").dropDuplicates([KEY]).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = _keyed(docs)
    leaks = stored(find_passages(keyed, read_table(spark, source_dir, "benchmark"), KEY).select(KEY).distinct(), "leaks")
    return keyed.join(leaks, KEY, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    keyed = _keyed(docs)
    copies = mix_sources(keyed, id_column=KEY).groupBy(KEY).agg(F.sum("copies").cast("int").alias("__copies")).where("__copies > 0")
    mixed = keyed.join(copies, KEY).dropDuplicates([KEY])
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with the ``shard`` (of 16) and the ``slot`` in it that each copy takes."""
    numbered = stored(docs.withColumn(KEY, F.monotonically_increasing_id()), "numbered-documents")
    placed = shard_documents(numbered, 16, KEY).select(KEY, "shard", "slot")
    return numbered.join(placed, KEY).select(*docs.columns, "shard", "slot")


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the documents of ``source_dir`` through all stages."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
