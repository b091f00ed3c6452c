"""Compare a Spark DataFrame with the rows of a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "contacts",
    "contact_pages",
    "contact_relisting",
    "db_customer",
    "db_customer_address",
    "db_address",
    "match_labels",
]


def data_dir(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(canon(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(canon(v) for v in r) for r in res.fetchall()]


def assert_same_rows(df, sql: str, source_dir: str, check_names: bool = True) -> int:
    """The DataFrame and the SQL return the same multiset of rows; returns the row count."""
    cols, expected = duck_rows(duck(source_dir), sql)
    if check_names:
        assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    ce, cg = Counter(expected), Counter(got)
    if ce != cg:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(expected)}\nmissing {missing}\nextra {extra}")
    return len(got)
