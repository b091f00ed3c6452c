"""Language of texts and pages from several kinds of evidence.

Text likelihoods come from hashed byte trigrams, learned from labelled texts. They are combined
by Bayes' rule with the language that the page's markup declares and with a prior for its host.
Host priors are smoothed towards their address suffix, and suffixes towards the whole
collection; all of them are sums over all rows, grouped by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.llm.storage import stored

BUCKETS = 1 << 16
# Labelled texts per language that the trigram model is fitted on.
TEXTS_PER_LANGUAGE = 2000
# Neighbouring trigrams overlap, so their evidence counts for less than that of independent ones.
TEXT_WEIGHT = 0.2
# Probability that markup declares the true language.
DECLARED_RIGHT = 0.9
# Rows' worth of belief that a host takes from its suffix, and a suffix from the collection.
PRIOR_ROWS = 10.0


def _buckets(text: str | None) -> np.ndarray:
    """Hashed byte trigrams of the text's letters, lower-cased."""
    block = np.frombuffer(f" {text or ''} ".lower().encode(), np.uint8).astype(np.uint32)
    codes = (block[:-2] << 16) | (block[1:-1] << 8) | block[2:]
    return ((codes * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def fit_trigrams(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of trigram buckets, from columns ``lang`` and ``text``.

    At most ``per_language`` texts of each language are used, those with the smallest hashes.
    """
    order = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    hashed = labelled.dropna(subset=["lang", "text"]).select("lang", F.xxhash64("text").alias("hash"), "text")
    chosen = hashed.select("lang", "hash").distinct().withColumn("place", order).where(F.col("place") <= per_language).select("lang", "hash")
    sample = hashed.join(F.broadcast(chosen), ["lang", "hash"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.lang, batch.text):
                counts = np.bincount(_buckets(text), minlength=BUCKETS)
                totals[lang] = totals.get(lang, 0) + counts
        if totals:
            yield pd.DataFrame({"lang": list(totals), "counts": [c.astype(np.int64).tobytes() for c in totals.values()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in rows.counts)
        return pd.DataFrame({"lang": rows.lang[:1], "counts": [total.tobytes()]})

    kind = "lang string, counts binary"
    summed = sample.select("lang", "text").mapInPandas(count, kind).groupBy("lang").applyInPandas(add, kind).collect()
    summed.sort(key=lambda row: row["lang"])
    counts = np.array([np.frombuffer(row["counts"], np.int64) for row in summed]).reshape(-1, BUCKETS) + 0.5
    return [row["lang"] for row in summed], np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _sums(name: str, languages: int) -> list:
    return [F.sum(F.col("text_belief")[i]).alias(f"{name}{i}") for i in range(languages)]


def identify_languages(rows: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``rows`` with the text replaced by ``language`` and ``confidence`` (0 to 1).

    Reads columns ``text``, ``declared`` (a language code or null) and ``host``. Missing evidence
    of one kind leaves the decision to the others. With no text, markup or host at all, the
    commonest language is returned with its share as the confidence. If the model knows no language,
    both are null.
    """
    languages, scores = model
    broadcast = rows.sparkSession.sparkContext.broadcast(scores)
    kept = [f for f in rows.schema.fields if f.name not in ("text", "language", "confidence")]
    names = [f.name for f in kept]
    if not languages:
        return rows.select(*names, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("confidence"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.ascontiguousarray(broadcast.value.T)
        for batch in batches:
            sums = np.array([np.bincount(b := _buckets(t), minlength=BUCKETS) @ table if len(t or "") > 10_000 else table[_buckets(t)].sum(axis=0) for t in batch.text]).reshape(-1, len(languages))
            sums[batch.text.isna() | (batch.text == "")] = 0
            beliefs = np.exp(TEXT_WEIGHT * (sums - sums.max(axis=1, keepdims=True)))
            beliefs /= beliefs.sum(axis=1, keepdims=True)
            yield batch[names].assign(text_belief=list(beliefs.astype(float)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    scored = stored(rows.select(*names, "text").mapInPandas(score, f"{fields}, text_belief array<double>"), "language-scores")
    scored = scored.withColumn("suffix", F.substring_index("host", ".", -1))

    n = len(languages)
    hosts = scored.where("host is not null").groupBy("suffix", "host").agg(*_sums("h", n), F.count("*").alias("host_rows"))
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"h{i}").alias(f"s{i}") for i in range(n)], F.sum("host_rows").alias("suffix_rows"))
    whole = scored.agg(*_sums("a", n), F.count("*").alias("all_rows")).first()
    base = [(whole[f"a{i}"] or 0.0) / max(whole["all_rows"], 1) for i in range(n)]
    by_suffix = [(F.col(f"s{i}") + PRIOR_ROWS * base[i]) / (F.col("suffix_rows") + PRIOR_ROWS) for i in range(n)]
    by_host = [(F.col(f"h{i}") + PRIOR_ROWS * by_suffix[i]) / (F.col("host_rows") + PRIOR_ROWS) for i in range(n)]
    priors = hosts.join(suffixes, "suffix").select("host", F.array(*by_host).alias("prior"))

    prior = F.coalesce("prior", F.array(*map(F.lit, base)))
    known = F.lower(F.substring("declared", 1, 2)).isin(languages)
    beliefs = [
        F.struct(
            (F.col("text_belief")[i] * prior[i] * F.when(~known | F.col("declared").isNull(), 1.0).when(
                F.lower(F.substring("declared", 1, 2)) == lang, DECLARED_RIGHT).otherwise((1 - DECLARED_RIGHT) / max(n - 1, 1))).alias("belief"),
            F.lit(lang).alias("lang"),
        )
        for i, lang in enumerate(languages)
    ]
    judged = scored.join(priors, "host", "left").withColumn("beliefs", F.array(*beliefs))
    best = F.array_max("beliefs")
    total = F.aggregate("beliefs", F.lit(0.0), lambda sum_, b: sum_ + b["belief"])
    return judged.select(*names, best["lang"].alias("language"), (best["belief"] / total).alias("confidence"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """``page_id, host, declared, text`` of raw pages: markup gives the declared language and is then removed."""
    html = F.col("html")
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b[^>]*>.*?</\1>", " "), r"<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]*://([^/?#:]*)", 1))
    return pages.select(
        "page_id", F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(html, r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2})", 1), F.lit("")).alias("declared"), text.alias("text"),
    )
