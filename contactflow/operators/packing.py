"""Wide rows of text carried through a shuffle as one value.

A row holds eight bytes of offset and length for each text column, which compress badly and can
outweigh the short values themselves. As one JSON array the same values take little more than half the room.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType == T.StringType()]


def pack(names: list[str]) -> Column:
    """The values of text columns as one text; NULL and '' stay apart."""
    values = F.array(*[F.col(f"`{name}`") for name in names]).cast("array<string>")
    return F.to_json(values, {"ignoreNullFields": "false"})


def unpack(df: DataFrame, packed: dict[str, list[str]]) -> DataFrame:
    """``df`` with each column of ``packed`` replaced by the text columns that :func:`pack` put in it.

    A NULL in a packed column gives NULL in all of its text columns.
    """
    options = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}
    df = df.withColumns({name: F.from_json(name, "array<string>", options) for name in packed})
    others = [F.col(f"`{c}`") for c in df.columns if c not in packed]
    return df.select(*others, *[F.get(name, F.lit(i)).alias(c) for name, texts in packed.items() for i, c in enumerate(texts)])
