"""Mix sources to target weights by dependent rounding of copy counts.

Each source has a target number of words. All its documents are wanted in the same, usually
fractional, number of copies. Pivotal rounding settles the fractions: of two unsettled documents
one hands words to the other until one of them has a whole number of copies. Words are moved, not
made, so the source's total holds; only its very last unsettled document is rounded by lot. Documents are
settled in chunks, whose leftovers meet in the next level of a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.llm.storage import stored

# Documents settled together, and leftovers that meet in one place of the next level.
CHUNK_ROWS = 4096
MOST_COPIES = 3


def settle(sizes: np.ndarray, shares: np.ndarray, lot: np.random.Generator) -> np.ndarray:
    """Round ``shares`` (0 to 1) to 0 or 1, all but one, keeping the sum of ``sizes * shares``.

    Documents come largest first, so the one left over tends to be small. Of two open documents, words move
    to the first one, or away from it, until either is settled. The odds of the two moves are such that each
    document's share stays what it was on average.
    """
    shares = shares.astype(float).copy()
    shares[sizes == 0] = 0
    held = -1
    for i, size in enumerate(sizes):
        if not 1e-9 < shares[i] < 1 - 1e-9:
            shares[i] = round(shares[i])
            continue
        if held < 0:
            held = i
            continue
        up = min(sizes[held] * (1 - shares[held]), size * shares[i])
        down = min(sizes[held] * shares[held], size * (1 - shares[i]))
        moved = up if lot.random() * (up + down) < down else -down
        shares[held] += moved / sizes[held]
        shares[i] -= moved / size
        still_open = [k for k in (held, i) if 1e-9 < shares[k] < 1 - 1e-9]
        for k in (held, i):
            if k not in still_open:
                shares[k] = round(shares[k])
        held = still_open[0] if still_open else -1
    return shares


def source_targets(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sources`` (source, source_size) with each one's ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and share the total size. No
    target exceeds ``MOST_COPIES`` times its source's size; the excess is shared again by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = stored(
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))), "mix-sources"
    )
    most = F.col("source_size") * MOST_COPIES
    total, all_weights = weighed.agg(F.sum("source_size"), F.sum("weight")).first()
    unit, before = (total or 0) / (all_weights or 1), -1.0
    while unit > before:
        full = F.col("weight") * unit > most
        capped, free = weighed.agg(F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        before, unit = unit, (total - capped) / free if free else unit
    return weighed.withColumn("target", F.least(F.col("weight") * unit, most.cast("double"))).drop("weight")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``(id, size, source_size, target, copies, taken)`` for every row of ``docs``.

    ``size`` counts words (null: 0), ``taken`` is ``copies * size``. Equal input and seed give equal
    copies, however the rows are spread; equal rows may swap theirs.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("source"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"), F.xxhash64(F.lit(seed), F.col(id_column), text).alias("tie"),
        ),
        "mix-rows",
    )
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")), weights)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(MOST_COPIES)))).otherwise(0.0)
    sources = stored(sources.withColumn("rate", rate).withColumnRenamed("source", "from"), "mix-targets")
    planned = rows.join(sources, F.col("source").eqNullSafe(F.col("from"))).withColumn("share", F.col("rate") - F.floor("rate"))

    largest = sources.agg(F.max("rows")).first()[0] or 0
    chunk = F.pmod(F.col("tie"), F.ceil(F.col("rows") / CHUNK_ROWS))
    open_rows = planned.where("size > 0").select("row", "source", "size", "tie", "share", chunk.alias("chunk"))
    settled = []
    chunks = -(-largest // CHUNK_ROWS)
    for level in range(64):
        last = chunks <= 1
        level_rows = stored(open_rows.groupBy("source", "chunk").applyInPandas(_settler(seed, level, last), open_rows.schema), f"mix-level-{level}")
        settled.append(level_rows.where("share in (0, 1)").select("row", "share"))
        if last:
            break
        open_rows = level_rows.where("share not in (0, 1)").withColumn("chunk", F.floor(F.col("chunk") / CHUNK_ROWS))
        chunks = -(-chunks // CHUNK_ROWS)
    extra = reduce(DataFrame.unionByName, settled).withColumnRenamed("share", "extra")
    copies = (F.floor("rate") + F.coalesce("extra", F.lit(0.0))).cast("long")
    return planned.join(extra, "row", "left").select(
        F.col("id").alias(id_column), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def _settler(seed: int, level: int, last: bool):
    def settle_chunk(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "tie"], ascending=[False, True])
        lot = np.random.default_rng([seed, level, len(rows), int(rows.tie.iloc[0]) & (2**63 - 1)])
        shares = settle(rows["size"].to_numpy(), rows.share.to_numpy(), lot)
        if last:
            left = (shares > 0) & (shares < 1)
            shares[left] = lot.random(left.sum()) < shares[left]
        return rows.assign(share=shares)

    return settle_chunk
