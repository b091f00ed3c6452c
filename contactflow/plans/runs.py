"""File-to-file jobs: snapshots, CSV staging, exports and the whole consolidation run.

Storage layout under a storage root, one folder per run id (an opaque text):

    raw/salesLT/{run}-{Customer|CustomerAddress|Address}/   CSV with header
    raw/donation/{run}-contacts/                           JSON Lines records
    transformation/{run}-donations/, transformation/{run}-sales/   CSV with header
    merged/{run}-leads/                                    CSV with header

A consolidation run's files are packed with gzip, so that the copies of each step take little room.
Every step writes with ``overwrite``: a rerun or a restart after a stop replaces the run's
folders, and the output committer publishes each folder only when its job succeeds, so
no partial or duplicated files survive. Different run ids never share a folder. The steps that
normalise, flatten and merge read only files that the run already has, so each can be started alone.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contactflow.operators.contacts import normalize_contacts
from contactflow.operators.customers import flatten_customers
from contactflow.operators.leads import lead_changes, merge_leads
from contactflow.plans.sqltext import staged
from contactflow.schemas import CONTACT_PREFIX, LANDED_CONTACT_SCHEMA, SALES_PREFIX, SALES_TABLES, STAGED_TYPES
from contactflow.session import work_dir
from contactflow.sources.files import TIMESTAMP_FORMAT, read_contact_json, read_csv, run_folder, write_csv, write_json_lines
from contactflow.sources.tables import read_table

log = logging.getLogger(__name__)


def restore_types(df: DataFrame) -> DataFrame:
    """Staged text columns back to the types that the lists use; columns may carry a list's prefix."""
    cols = []
    for name in df.columns:
        c, kind = F.col(f"`{name}`"), STAGED_TYPES.get(name.removeprefix(CONTACT_PREFIX).removeprefix(SALES_PREFIX))
        if kind == "timestamp":
            c = F.to_timestamp(c, TIMESTAMP_FORMAT)
        elif kind:
            c = c.cast(kind)
        cols.append(c.alias(name))
    return df.select(*cols)


def _write_counted(df: DataFrame, path: str, name: str, packed: bool = True, **extra) -> dict:
    obs = Observation(name)
    write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra.values()), path, packed=packed)
    return obs.get


@dataclass
class RunReport:
    run_id: str
    sales_rows: dict
    contact_rows: int
    customer_rows: int
    merged_rows: int
    matched_rows: int


def run_paths(storage_root: str, run_id: str) -> dict[str, str]:
    root = storage_root.rstrip("/")
    paths = {name: run_folder(f"{root}/raw/salesLT", run_id, name) for name in SALES_TABLES}
    paths.update(
        contacts=run_folder(f"{root}/raw/donation", run_id, "contacts"),
        donations=run_folder(f"{root}/transformation", run_id, "donations"),
        sales=run_folder(f"{root}/transformation", run_id, "sales"),
        leads=run_folder(f"{root}/merged", run_id, "leads"),
    )
    return paths


def land_run(spark: SparkSession, storage_root: str, run_id: str, contacts: DataFrame, sales: dict[str, DataFrame]) -> dict[str, int]:
    """Copy the run's sources to its raw folders; returns the rows of each sales table.

    ``contacts`` are the run's landed contact records and ``sales`` maps 'Customer',
    'CustomerAddress' and 'Address' to the source tables (JDBC reads in production).
    """
    p = run_paths(storage_root, run_id)
    counts = {name: int(_write_counted(df, p[name], f"snapshot_{name}_{run_id}")["rows"]) for name, df in sales.items()}
    write_json_lines(contacts.select(*[F.col(f.name) for f in LANDED_CONTACT_SCHEMA.fields]), p["contacts"], packed=True)
    return counts


def run_contacts(spark: SparkSession, storage_root: str, run_id: str) -> DataFrame:
    """The run's normalised contacts, worked out from its raw records."""
    raw = read_contact_json(spark, run_paths(storage_root, run_id)["contacts"], LANDED_CONTACT_SCHEMA, multi_line=False)
    return normalize_contacts(raw)


def run_customers(spark: SparkSession, storage_root: str, run_id: str) -> DataFrame:
    """The run's flattened customers, worked out from its raw copies of the sales tables."""
    p = run_paths(storage_root, run_id)
    return flatten_customers(*[restore_types(read_csv(spark, p[name])) for name in SALES_TABLES])


def normalize_step(spark: SparkSession, storage_root: str, run_id: str) -> int:
    """Write the run's normalised contacts, replacing only those; returns their number."""
    rows = run_contacts(spark, storage_root, run_id)
    return int(_write_counted(rows, run_paths(storage_root, run_id)["donations"], f"donations_{run_id}")["rows"])


def flatten_step(spark: SparkSession, storage_root: str, run_id: str) -> int:
    """Write the run's flattened customers, replacing only those; returns their number."""
    rows = run_customers(spark, storage_root, run_id)
    return int(_write_counted(rows, run_paths(storage_root, run_id)["sales"], f"sales_{run_id}")["rows"])


def merge_step(spark: SparkSession, storage_root: str, run_id: str) -> tuple[int, int]:
    """Write the run's lead list from its two staged lists; returns its rows and those that pair both lists."""
    p = run_paths(storage_root, run_id)
    merged = merge_leads(restore_types(read_csv(spark, p["donations"])), restore_types(read_csv(spark, p["sales"])))
    matched = F.count_if(F.col("contact_emailaddress").isNotNull() & F.col("sales_EmailAddress").isNotNull())
    counts = _write_counted(merged, p["leads"], f"leads_{run_id}", matched=matched.alias("matched"))
    return int(counts["rows"]), int(counts["matched"])


STEPS = {"normalize": normalize_step, "flatten": flatten_step, "merge": merge_step}


def run_leads(spark: SparkSession, storage_root: str, run_id: str) -> DataFrame:
    """The lead list that a run has written, with its types; no other run's files are read."""
    return restore_types(read_csv(spark, run_paths(storage_root, run_id)["leads"]))


def run_lead_changes(spark: SparkSession, storage_root: str, earlier: str, later: str) -> DataFrame:
    """Leads whose rows differ between the lists that two runs have written."""
    return lead_changes(run_leads(spark, storage_root, earlier), run_leads(spark, storage_root, later))


def run_consolidation(
    spark: SparkSession, storage_root: str, run_id: str, contacts: DataFrame, sales: dict[str, DataFrame]
) -> tuple[DataFrame, RunReport]:
    """Land, normalise, flatten and merge for one run id; returns the lead list read back."""
    sales_rows = land_run(spark, storage_root, run_id, contacts, sales)
    contact_rows = normalize_step(spark, storage_root, run_id)
    customer_rows = flatten_step(spark, storage_root, run_id)
    report = RunReport(run_id, sales_rows, contact_rows, customer_rows, *merge_step(spark, storage_root, run_id))
    log.info("consolidation run %s: %s", run_id, report)
    return run_leads(spark, storage_root, run_id), report


def _sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    return read_table(spark, source_dir, "contacts"), {name: read_table(spark, source_dir, table) for name, table in SALES_TABLES.items()}


def consolidate_leads_run(spark: SparkSession, source_dir: str, run_id: str = "1111") -> DataFrame:
    """The whole consolidation for one run under a fresh storage root; returns the lead list."""
    leads, _ = run_consolidation(spark, work_dir(spark, "consolidation"), run_id, *_sources(spark, source_dir))
    return leads


def normalize_contacts_run(spark: SparkSession, source_dir: str, run_id: str = "1111") -> DataFrame:
    """Contacts landed and normalised for one run; the list is written to the run's folder and returned."""
    root = work_dir(spark, "normalize")
    land_run(spark, root, run_id, read_table(spark, source_dir, "contacts"), {})
    log.info("run %s: %d normalised contacts", run_id, normalize_step(spark, root, run_id))
    return run_contacts(spark, root, run_id)


def flatten_customers_run(spark: SparkSession, source_dir: str, run_id: str = "1111") -> DataFrame:
    """Sales tables copied and flattened for one run; the list is written to the run's folder and returned."""
    root = work_dir(spark, "flatten")
    contacts, sales = _sources(spark, source_dir)
    land_run(spark, root, run_id, contacts.limit(0), sales)
    log.info("run %s: %d flattened customers", run_id, flatten_step(spark, root, run_id))
    return run_customers(spark, root, run_id)


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], target_root: str, run_id: str) -> DataFrame:
    """Copy each table to ``{target_root}/{run_id}-{name}`` as CSV; one row of counts per table."""
    counts = [
        (name, int(_write_counted(df, run_folder(target_root, run_id, name), f"copy_{name}_{run_id}", packed=False)["rows"]))
        for name, df in tables.items()
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def snapshot_sales_tables(spark: SparkSession, source_dir: str, run_id: str = "1111") -> DataFrame:
    """Copy the three sales tables into a run's raw folders and report their row counts."""
    tables = {name: read_table(spark, source_dir, table) for name, table in SALES_TABLES.items()}
    return snapshot_tables(spark, tables, work_dir(spark, "snapshot") + "/raw/salesLT", run_id)


def stage_round_trip(spark: SparkSession, df: DataFrame, run_dir: str) -> DataFrame:
    """Write ``df`` as CSV with a header into ``run_dir``, replacing it, and read it back staged."""
    write_csv(df, run_dir)
    return read_csv(spark, run_dir)


def csv_stage_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """db_customer staged twice into the same run folder and read back as text: one copy remains."""
    customers = read_table(spark, source_dir, "db_customer")
    run_dir = work_dir(spark, "stage_round_trip")
    stage_round_trip(spark, customers, run_dir)
    return stage_round_trip(spark, customers, run_dir)


def export_table(spark: SparkSession, df: DataFrame, target: str) -> tuple[DataFrame, int]:
    """Dump ``df`` as headerless CSV into a new folder; fails if ``target`` already exists."""
    obs = Observation(f"export_{abs(hash(target))}")
    write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), target, mode="errorifexists", header=False)
    return read_csv(spark, target, columns=df.columns, header=False), int(obs.get["rows"])


def export_customer_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """db_customer exported as headerless CSV to a new folder and read back as text."""
    exported, _ = export_table(spark, read_table(spark, source_dir, "db_customer"), work_dir(spark, "export") + "/customer")
    return exported


_CUSTOMER_TEXT_SQL = ", ".join(
    [
        "CAST(CustomerID AS VARCHAR) AS CustomerID",
        "CAST(NameStyle AS VARCHAR) AS NameStyle",
    ]
    + [
        f"{staged(c)} AS {c}"
        for c in ["Title", "FirstName", "MiddleName", "LastName", "Suffix", "CompanyName", "SalesPerson", "EmailAddress", "Phone", "rowguid"]
    ]
    + ["strftime(timezone('UTC', ModifiedDate), '%Y-%m-%dT%H:%M:%S.%fZ') AS ModifiedDate"]
)

CSV_STAGE_ROUND_TRIP_SQL = f"SELECT {_CUSTOMER_TEXT_SQL} FROM db_customer"
EXPORT_CUSTOMER_TABLE_SQL = CSV_STAGE_ROUND_TRIP_SQL

SNAPSHOT_SALES_TABLES_SQL = """
SELECT 'Customer' AS table_name, count(*) AS row_count FROM db_customer UNION ALL
SELECT 'CustomerAddress', count(*) FROM db_customer_address UNION ALL
SELECT 'Address', count(*) FROM db_address
"""
