"""A full outer join that stays balanced when one key holds a large share of the rows.

Adaptive execution splits the hot partitions of inner and anti joins, but not those of full outer
joins. The join is therefore built from three that it can split: the matching pairs, the left rows
without a partner and the right rows without one. Each joins on the key and its hash; that
combination is shuffled afresh, and only a fresh shuffle can be split. Rows without a key pair with
nothing and take no part in the joins, so the three read the same shuffle of each side. The text columns
of each side cross that shuffle as one value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.operators.packing import pack, text_columns, unpack

_KEY = ["__join_key", "__join_hash"]


def _keyed(df: DataFrame, key: Column) -> DataFrame:
    return df.withColumn(_KEY[0], key.cast("string")).withColumn(_KEY[1], F.xxhash64(_KEY[0]))


def _packed(df: DataFrame, name: str, texts: list[str]) -> DataFrame:
    """``df`` with its text columns ``texts`` in the one column ``name``."""
    return df.withColumn(name, pack(texts)).drop(*texts)


def _distinct_keys(keyed: DataFrame) -> DataFrame:
    """The keys once each. The hash is added last, so the join has to shuffle them anew."""
    return _keyed(keyed.select(_KEY[0]).distinct(), F.col(_KEY[0])).select(*_KEY)


def full_outer_join_spread(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column) -> DataFrame:
    """Full outer join of ``left`` and ``right`` on ``left_key = right_key``.

    Same rows as ``left.join(right, left_key == right_key, 'full_outer')``: every matching
    pair, plus each row of either side that matches nothing with the other side NULL.
    NULL keys never match. Column names of the two sides must be distinct.
    """
    overlap = {c.lower() for c in left.columns} & {c.lower() for c in right.columns}
    if overlap:
        raise ValueError(f"column names occur on both sides: {sorted(overlap)}")
    columns = [*left.columns, *right.columns]
    texts = {"__left_texts": text_columns(left), "__right_texts": text_columns(right)}
    keyed = _keyed(left, left_key), _keyed(right, right_key)
    left, right = (_packed(side, name, texts[name]) for side, name in zip(keyed, texts))
    keyless = [side.where(F.col(_KEY[0]).isNull()) for side in (left, right)]
    left, right = (side.where(F.col(_KEY[0]).isNotNull()) for side in (left, right))
    pairs = left.join(right, _KEY).drop(*_KEY)
    lone = [left.join(_distinct_keys(right), _KEY, "left_anti"), right.join(_distinct_keys(left), _KEY, "left_anti"), *keyless]
    rows = reduce(lambda rows, more: rows.unionByName(more.drop(*_KEY), allowMissingColumns=True), lone, pairs)
    return unpack(rows, texts).select(*columns)
