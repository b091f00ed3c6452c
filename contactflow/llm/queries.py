"""The operators of this package applied to the raw tables of one source folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.contamination import find_passages
from contactflow.llm.importance import importance_resample
from contactflow.llm.languages import fit_trigrams, identify_languages, page_evidence
from contactflow.llm.license_scan import scan_licenses
from contactflow.llm.line_rules import judge_lines
from contactflow.llm.mixing import mix_sources
from contactflow.llm.near_duplicates import near_duplicate_components
from contactflow.llm.secret_scan import find_secrets
from contactflow.llm.sharding import shard_documents
from contactflow.llm.token_alignment import align_tokens
from contactflow.llm.url_rules import RULES, judge_urls, rule_table
from contactflow.llm.vector_duplicates import vector_duplicates
from contactflow.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its number of shingles and the smallest document it is linked with."""
    return near_duplicate_components(read_table(spark, source_dir, "documents"))


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its text counts and whether it is kept after its lines were cleaned."""
    judged = judge_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_words", "kept"]
    return judged.select("doc_id", *[F.col(f"quality.{field}").alias(field) for field in fields])


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or slightly edited, with the item and the edits."""
    return find_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the secrets in it: counts of the main kinds, a digest of those, and all spans."""
    main = ["assign", "access", "hex"]
    found = find_secrets(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda span: span["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in main],
        F.sha2(_listed(of(*main)), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard among 16 of nearly equal bytes, and its slot there."""
    dealt = shard_documents(read_table(spark, source_dir, "documents"), 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    return mix_sources(read_table(spark, source_dir, "documents"), (5, 2, 1))


def text_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every page and every document; a row has either ``page_id`` or ``doc_id``.

    The trigram model is fitted on labelled documents. Documents bring no markup and no host.
    """
    documents = read_table(spark, source_dir, "documents")
    pages = page_evidence(read_table(spark, source_dir, "pages")).withColumn("doc_id", F.lit(None).cast("long"))
    rows = pages.unionByName(documents.select("doc_id", "text"), allowMissingColumns=True)
    return identify_languages(rows, fit_trigrams(documents)).select("doc_id", "page_id", "host", "declared", "language", "confidence")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the license phrases in it and the labels of all license notices."""
    scanned = scan_licenses(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    words = F.transform("phrases", lambda place: place["word"])
    labels = lambda places: F.array_distinct(F.transform(places, lambda place: place["label"]))
    confidences = F.transform("detections", lambda found: found["confidence"])
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(labels("phrases")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels("phrases"), labels("detections"))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(confidences), F.lit(0.0))).alias("score"),
    )


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page with its host, path and the rule that allows or blocks its URL."""
    judged = judge_urls(read_table(spark, source_dir, "pages").select("page_id", "url"), rule_table(spark, RULES))
    return judged.select("page_id", "url_rule.host", "url_rule.path", "url_rule.rule", "url_rule.verdict")


def aligned_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with how its tokens of two vocabularies line up, and how usual its token pairs are.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; it defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return align_tokens(read_table(spark, source_dir, "documents"), *paths)[0]


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the smallest embedding it is linked with."""
    return vector_duplicates(read_table(spark, source_dir, "embeddings"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its weight towards the benchmark's words; the tenth drawn by it is ranked."""
    return importance_resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
