"""Draw the documents that look most like a target collection.

Runs of words are hashed into buckets. A bucket's gain says how much commoner it is in the target than
in the raw documents; a document's weight is the sum over its runs. Gumbel noise on the weights turns
"take the highest" into a draw without replacement in proportion to the weights.

Counting the raw documents is the expensive part, and much of their text repeats. Newlines cut texts into
lines; equal lines are grouped, their runs counted once and multiplied by the number of occurrences. Runs
that reach over a line's end are counted apart, document by document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.llm.storage import stored
from contactflow.llm.words import words_of

BUCKETS = 10_000


def runs_of(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` words in a row, joined by one space."""
    return words + [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]


def runs_across_lines(text: bytes | None, longest: int) -> list[bytes]:
    """The runs of a text that begin in one line and end in a later one."""
    words, line_of = [], []
    for number, line in enumerate((text or b"").split(b"\n")):
        own = words_of(line)
        words += own
        line_of += [number] * len(own)
    starts = {i for end in range(1, len(words)) if line_of[end - 1] != line_of[end] for i in range(max(0, end - longest + 1), end)}
    return [b" ".join(words[i : i + n]) for i in starts for n in range(2, longest + 1) if i + n <= len(words) and line_of[i + n - 1] != line_of[i]]


def _bucket_counter(features, buckets: int):
    """Sums ``features`` of column 0, each times column 1, into one row per bucket and task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text, times in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                for run in features(text):
                    totals[crc32(run) % buckets] += times
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["bucket", "features"])

    return count


def bucket_counts(texts: DataFrame, text_column: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket, repeats counted."""
    text = texts.select(F.col(text_column).cast("string").alias("text")).where("text is not null")
    lines = text.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    schema = "bucket bigint, features bigint"
    counted = lines.mapInArrow(_bucket_counter(lambda line: runs_of(words_of(line), longest), buckets), schema)
    if longest > 1:
        across = _bucket_counter(lambda whole: runs_across_lines(whole, longest), buckets)
        counted = counted.unionByName(text.select("text", F.lit(1).cast("long").alias("times")).mapInArrow(across, schema))
    totals = np.zeros(buckets, np.int64)
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():
        totals[bucket] = features
    return totals


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the raw texts, smoothed by one, rounded down."""
    all_raw, all_target, buckets = int(raw.sum()), int(target.sum()), len(raw)
    ratios = ((int(t) + 1) * (all_raw + buckets) / ((int(s) + 1) * (all_target + buckets)) for s, t in zip(raw, target))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _weigher(gains: np.ndarray, longest: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, buckets = gains.tolist(), len(gains)
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = words_of(text)
                runs = runs_of(words, longest)
                rows.append((len(words), len(runs), sum([table[crc32(run) % buckets] for run in runs])))
            columns = [pa.array([row[k] for row in rows], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_features", "weight"])

    return weigh


def _ranked(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with ``rank`` from 1 on in ``order``. Rows are dealt by range, and each range counts on from those before."""
    ranged = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "importance-order")
    before = F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranged.groupBy("range").agg(F.count("*").alias("rows")).select("range", F.coalesce(before, F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranged.withColumn("own", own).join(F.broadcast(starts), "range").withColumn("rank", F.col("start") + F.col("own")).drop("range", "own", "start")


def importance_resample(docs: DataFrame, target: DataFrame, share: tuple[int, int] = (10, 100), least_words: int = 20, longest: int = 1,
                        buckets: int = BUCKETS, seed: int = 2024, id_column: str = "doc_id", text_column: str = "text",
                        target_text_column: str = "text") -> DataFrame:
    """``(id, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the documents with at least ``least_words`` words the ``share`` (a fraction, rounded down) with the
    highest scores is drawn; ``rank`` orders them and is null for all others. Ties go to the smaller id.
    Null and empty texts have no features and weight 0, and are never drawn. Equal input and seed
    give equal draws. A missing id counts as an empty one; rows that repeat an id draw the same noise.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, longest, buckets), bucket_counts(target, target_text_column, longest, buckets))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    weighed = rows.mapInArrow(_weigher(gains, longest), f"id {id_type}, n_words bigint, n_features bigint, weight bigint")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    lot = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((lot + 0.5) / 4294967296.0)))
    scored = weighed.withColumns({"score": (F.col("weight") + noise).cast("long"), "row": F.monotonically_increasing_id()})
    scored = stored(scored, "importance-scores")

    able = scored.where(F.col("n_words") >= least_words).select("row", "score", "id")
    drawn = able.count() * share[0] // share[1]
    ranks = _ranked(able, [F.col("score").desc(), F.col("id").asc()]).where(F.col("rank") <= drawn).select("row", "rank")
    return scored.join(ranks, "row", "left").select(F.col("id").alias(id_column), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
