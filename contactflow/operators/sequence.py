"""Previous and next row within a key, without putting a whole key into one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key to one task; a
key holding a large share of the rows then runs alone. Here the rows are range-partitioned
on (key, order) instead, so a large key spans several consecutive partitions ("chunks").
Neighbours are found inside each chunk with a window over (key, chunk), and the rows at
chunk edges take their neighbour from the adjacent chunk of the same key, read from a
table with one row per (key, chunk). The chunked rows are checkpointed once, so both
uses agree on every row's chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactflow.session import cut_lineage

_PID = "__chunk"


def with_neighbours(df: DataFrame, key: str, order: str, values: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` plus ``prev_<c>`` and ``next_<c>`` for ``order`` and each of ``values``.

    Neighbours are taken in ``order`` within ``key``; the first row of a key has NULL
    ``prev_*`` and the last NULL ``next_*``. ``(key, order)`` should be unique.
    """
    cols = [order, *values]
    by = [F.col(key), F.col(order)]
    # Without an explicit count adaptive execution may merge small neighbouring ranges.
    ranged = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    # Range boundaries are sampled from the input, whose row order after a shuffle can vary
    # between evaluations; checkpointing fixes each row's chunk once for both uses below.
    ranged = cut_lineage(ranged.withColumn(_PID, F.spark_partition_id()))

    w = Window.partitionBy(key, _PID).orderBy(order)
    local = ranged.select(
        *df.columns,
        _PID,
        *[F.lag(c).over(w).alias(f"__lp_{c}") for c in cols],
        *[F.lead(c).over(w).alias(f"__ln_{c}") for c in cols],
    )

    edges = ranged.groupBy(key, _PID).agg(
        F.min_by(F.struct(*cols), F.col(order)).alias("__first"),
        F.max_by(F.struct(*cols), F.col(order)).alias("__last"),
    )
    chunk_order = Window.partitionBy(key).orderBy(_PID)
    edges = edges.select(
        key,
        _PID,
        F.lag("__last").over(chunk_order).alias("__carry_prev"),
        F.lead("__first").over(chunk_order).alias("__carry_next"),
    )

    joined = local.join(edges, [key, _PID], "left")

    def pick(side: str, carry: str, c: str) -> Column:
        at_edge = F.col(f"__l{side}_{order}").isNull()
        return F.when(at_edge, F.col(carry).getField(c)).otherwise(F.col(f"__l{side}_{c}"))

    return joined.select(
        *df.columns,
        *[pick("p", "__carry_prev", c).alias(f"prev_{c}") for c in cols],
        *[pick("n", "__carry_next", c).alias(f"next_{c}") for c in cols],
    )
