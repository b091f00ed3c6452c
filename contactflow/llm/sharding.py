"""Deal documents into shards of nearly equal size by best-fit-decreasing bin packing.

Copies of one text form a group that stays together. Groups of a noticeable size are packed one
by one; the many small ones are first bundled by hash. Both kinds are bounded in number, whatever
the input, because each large group holds a fixed least share of all bytes and the bundles have
a fixed count. The smallest capacity at which the packing needs no more than the wanted number of
shards makes them nearly equal. A group larger than a whole shard can't stay together: it is split.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.llm.storage import stored

# Bundles of small groups for each shard; a group above one such part of a shard is packed alone.
PARTS = 1024
# Rows numbered together.
ROWS_PER_CHUNK = 100_000


def best_fit_decreasing(sizes: dict[int, int], capacity: int) -> dict[int, int]:
    """Bin of each item: largest first, each into the fullest bin that still takes it, else a new one.

    Bins are kept ordered by the room they have left, so the tightest fit is one binary search.
    """
    room: list[tuple[int, int]] = []
    placed: dict[int, int] = {}
    for item, size in sorted(sizes.items(), key=lambda entry: (-entry[1], entry[0])):
        at = bisect_left(room, (size, -1))
        left, shard = room.pop(at) if at < len(room) else (capacity, len(room))
        placed[item] = shard
        insort(room, (left - size, shard))
    return placed


def balanced_bins(sizes: dict[int, int], bins: int) -> dict[int, int]:
    """Best-fit-decreasing at the smallest capacity found that needs at most ``bins`` bins."""
    total, largest = sum(sizes.values()), max(sizes.values(), default=0)
    low, high = max(-(-total // bins), largest), max(2 * -(-total // bins), largest) + 1
    best = best_fit_decreasing(sizes, high)
    while low < high:
        middle = (low + high) // 2
        packed = best_fit_decreasing(sizes, middle)
        if max(packed.values(), default=0) < bins:
            best, high = packed, middle
        else:
            low = middle + 1
    return best


def shard_documents(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the UTF-8 bytes of the text plus one, a null text counting as empty. Slots number
    the rows of a shard from 0 without gaps, in an order that hangs on the rows alone.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("print"), F.xxhash64(F.lit("copy"), text).alias("second_print"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    capacity = max(1, -(-total // shards))
    # At most shards * PARTS groups reach this size, so their table is small enough to send around.
    large = rows.groupBy("print", "second_print").agg(F.sum("size").alias("bytes")).where(F.col("bytes") * PARTS >= capacity).withColumn(
        "pieces", F.when(F.col("bytes") > capacity, F.ceil(F.col("bytes") * 64 / capacity)).otherwise(1)
    )
    piece = F.pmod(F.xxhash64("id"), F.col("pieces"))
    packed = F.when(F.col("pieces").isNotNull(), F.xxhash64("print", "second_print", piece)).otherwise(
        F.pmod(F.col("print"), F.lit(shards * PARTS))
    )
    dealt = rows.join(F.broadcast(large), ["print", "second_print"], "left").withColumn("item", packed).drop("bytes", "pieces")
    sizes = {row["item"]: row["bytes"] for row in dealt.groupBy("item").agg(F.sum("size").alias("bytes")).collect()}
    bins = docs.sparkSession.createDataFrame(list(balanced_bins(sizes, shards).items()), "item bigint, shard int")
    chunks = max(1, rows.count() // (shards * ROWS_PER_CHUNK))
    placed = dealt.join(F.broadcast(bins), "item").withColumn("chunk", F.pmod(F.xxhash64("id", "print"), F.lit(chunks)))
    return _numbered(placed).select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot")


def _numbered(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard: in its chunks, each after the rows of the chunks before."""
    placed = stored(placed, "shard-placed")
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("shard", "chunk").agg(F.count("*").alias("rows")).select("shard", "chunk", F.coalesce(before, F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("id", "print", "second_print"))
    return placed.withColumn("own", own).join(starts, ["shard", "chunk"]).withColumn("slot", F.col("start") + F.col("own") - 1)
