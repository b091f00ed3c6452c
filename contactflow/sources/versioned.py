"""Tables kept as numbered versions, each in its own ``version=n`` Parquet folder.

Writing version ``n`` replaces only its own folder, and Spark marks the folder with a
``_SUCCESS`` file once all of its rows are there. Readers take the highest marked version, so
a job that stops half-way leaves nothing that counts, and a rerun of the same ``n`` replaces
it. A version without rows is a version all the same. This is what makes upserts and
watermarks idempotent without a table format such as Delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactflow.session import folder_names, path_exists

VERSION = "version"


def _folder(root: str, version: int) -> str:
    return f"{root}/{VERSION}={int(version)}"


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(_folder(root, version))


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Highest committed version (below ``before`` when given), or None for a new table."""
    prefix = f"{VERSION}="
    versions = sorted((int(n.removeprefix(prefix)) for n in folder_names(spark, root) if n.startswith(prefix)), reverse=True)
    wanted = (v for v in versions if before is None or v < before)
    return next((v for v in wanted if path_exists(spark, f"{_folder(root, v)}/_SUCCESS")), None)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(_folder(root, version))
