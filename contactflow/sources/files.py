"""JSON and CSV sources and sinks of the landing and staging zones.

CSV is the staging format between jobs: every column comes back as text, trimmed of
code points 0-32, with '' as NULL. The helpers pin the options that make that round
trip exact (RFC-4180 quoting, multi-line records, microsecond timestamps with offset).
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.functions.text import stage
from contactflow.schemas import CONTACT_SCHEMA

# Timestamp text written to CSV: ISO-8601 with microseconds and a UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# JSON text keeps timestamps to the microsecond, like the Parquet sources.
_JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Options that pack a run's files to a fraction of their text. A packed file is read by one task, so its
# records are limited and large tables give many files.
PACKED = {"compression": "gzip", "zlib.compress.level": "DEFAULT_COMPRESSION", "maxRecordsPerFile": 250_000}


def run_folder(root: str, run_id: str, name: str) -> str:
    """Folder of one output of a run. Run ids are opaque, so characters with a meaning in paths are encoded."""
    return f"{root.rstrip('/')}/{quote(run_id, safe='')}-{name}"


def read_contact_json(
    spark: SparkSession, path: str, schema: T.StructType = CONTACT_SCHEMA, multi_line: bool = True
) -> DataFrame:
    """Read landed contact files with a fixed schema.

    ``multi_line=True`` reads files that each hold one JSON array (one row per element);
    ``False`` reads JSON Lines, as written by :func:`append_json_lines`. Members outside the
    schema are dropped and fields absent from every record come back as NULL columns.
    """
    reader = spark.read.schema(schema).options(multiLine=multi_line, mode="FAILFAST", **_JSON_OPTIONS)
    return reader.json(path)


def append_json_lines(df: DataFrame, path: str) -> None:
    """Append records as JSON Lines part files, writing NULL fields as JSON null.

    Appending adds new part files and never rewrites earlier ones, so a rerun adds a batch
    instead of corrupting the previous landing.
    """
    write_json_lines(df, path, mode="append")


def append_raw_json(records: DataFrame, path: str) -> None:
    """Append parsed JSON values (VARIANT column ``record``) whole, one line of JSON each.

    Every member keeps its name, value and type, those that are JSON null included. Earlier files
    are never touched, and a batch without records adds none.
    """
    records.select(F.to_json("record").alias("value")).write.mode("append").text(path)


def read_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """Records written by :func:`append_raw_json`: ``record`` as VARIANT, and its number of ``members``."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(F.parse_json("value").alias("record"), F.size(F.json_object_keys("value")).alias("members"))


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite", packed: bool = False) -> None:
    """Write JSON Lines part files (NULL fields as JSON null, timestamps to the microsecond), ``packed`` with gzip."""
    df.write.mode(mode).options(ignoreNullFields=False, **_JSON_OPTIONS, **(PACKED if packed else {})).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True, packed: bool = False) -> None:
    """Write CSV part files, ``packed`` with gzip. ``overwrite`` replaces the folder; ``errorifexists`` refuses to."""
    df.write.mode(mode).options(header=header, **_CSV_OPTIONS, **(PACKED if packed else {})).csv(path)


def read_csv(
    spark: SparkSession, path: str, columns: list[str] | None = None, header: bool = True, staged: bool = True
) -> DataFrame:
    """Read a folder's ``*.csv`` and ``*.csv.gz`` part files with every column as text.

    ``columns`` names the columns of headerless files. With ``staged`` each value is
    trimmed of code points 0-32 and '' becomes NULL, which is the text a staging round
    trip promises whatever the writer did.
    """
    reader = spark.read.options(header=header, multiLine=True, lineSep="\n", pathGlobFilter="*.{csv,csv.gz}", **_CSV_OPTIONS)
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType(), True) for c in columns]))
    df = reader.csv(path)
    if staged:
        df = df.select(*[stage(F.col(f"`{c}`")).alias(c) for c in df.columns])
    return df


def as_csv_text(df: DataFrame) -> DataFrame:
    """Every column as the text a CSV writer puts in the file (timestamps in ISO-8601)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.date_format(c, TIMESTAMP_FORMAT)
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)
