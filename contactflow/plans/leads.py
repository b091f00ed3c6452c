"""Lead-list jobs: normalise contacts, flatten customers, merge them on e-mail, and report.

Each job is a function of ``(spark, source_dir)`` that reads the raw tables from
``source_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.text import stage
from contactflow.operators import contacts as contact_ops
from contactflow.operators import customers as customer_ops
from contactflow.operators import leads as lead_ops
from contactflow.operators.customers import stage_strings
from contactflow.operators.versions import latest_versions
from contactflow.plans.sqltext import (
    FLAT_CUSTOMERS_SQL,
    MERGED_COLUMNS_SQL,
    NORMALIZED_CONTACTS_SQL,
    staged_lists_sql,
)
from contactflow.schemas import CONTACT_FIELDS, MERGED_LEAD_COLUMNS
from contactflow.sources.tables import read_table


def normalized_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone-consenting contact records with the first usable value of each ranked attribute."""
    return contact_ops.normalize_contacts(read_table(spark, source_dir, "contacts"))


def flattened_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales customer with its main-office address as flat columns."""
    return customer_ops.flatten_customers(
        read_table(spark, source_dir, "db_customer"),
        read_table(spark, source_dir, "db_customer_address"),
        read_table(spark, source_dir, "db_address"),
    )


def merged_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contacts and customers side by side where their staged e-mails are equal."""
    return lead_ops.merge_leads(normalized_contacts(spark, source_dir), flattened_customers(spark, source_dir))


def matched_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged rows that pair a contact with a customer: the overlap itself, row by row."""
    contacts = lead_ops.prefixed(stage_strings(normalized_contacts(spark, source_dir)), "contact_")
    customers = lead_ops.prefixed(stage_strings(flattened_customers(spark, source_dir)), "sales_")
    pairs = contacts.join(customers, F.col("contact_emailaddress") == F.col("sales_EmailAddress"))
    return lead_ops.matched_filter(pairs.select(*MERGED_LEAD_COLUMNS))


def lead_overlap_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sizes of both lists and of the merged list, and the number of matched pairs."""
    return lead_ops.overlap_counts(normalized_contacts(spark, source_dir), flattened_customers(spark, source_dir))


def preview_merged_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 20 merged rows in a fixed order, for a quick look."""
    return lead_ops.preview_order(merged_leads(spark, source_dir), ["contact_contactid", "sales_CustomerID"])


def lead_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged rows found in both lists, only among contacts, or only among customers."""
    return lead_ops.source_mix(normalized_contacts(spark, source_dir), flattened_customers(spark, source_dir))


def overlap_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per contact country: merged contact rows, and how many of them found a customer."""
    return lead_ops.overlap_by_country(normalized_contacts(spark, source_dir), flattened_customers(spark, source_dir))


def normalized_email_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lead merge with e-mails compared regardless of letter case."""
    return lead_ops.merge_leads(
        normalized_contacts(spark, source_dir), flattened_customers(spark, source_dir), case_insensitive=True
    )


def leads_from_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lead merge over only the newest version of each contact."""
    newest = latest_versions(read_table(spark, source_dir, "contacts"), CONTACT_FIELDS)
    return lead_ops.merge_leads(contact_ops.normalize_contacts(newest), flattened_customers(spark, source_dir))


def missed_case_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact-customer pairs whose staged e-mails differ only in letter case.

    Each side is reduced to distinct (id, e-mail) before the join, so the front-desk
    mailbox shared by many contact rows crosses the shuffle once per contact.
    """
    c = (
        normalized_contacts(spark, source_dir)
        .select("contactid", stage("emailaddress").alias("contact_email"))
        .where(F.col("contact_email").isNotNull())
        .distinct()
    )
    s = (
        flattened_customers(spark, source_dir)
        .select("CustomerID", stage("EmailAddress").alias("customer_email"))
        .where(F.col("customer_email").isNotNull())
        .distinct()
    )
    return (
        c.join(s, F.lower(c.contact_email) == F.lower(s.customer_email))
        .where(F.col("contact_email") != F.col("customer_email"))
        .select("contactid", "CustomerID", "contact_email", "customer_email")
        .distinct()
    )


NORMALIZE_CONTACTS_SQL = NORMALIZED_CONTACTS_SQL
FLATTEN_CUSTOMERS_SQL = FLAT_CUSTOMERS_SQL

MERGE_LEADS_SQL = (
    staged_lists_sql() + f"SELECT {MERGED_COLUMNS_SQL} FROM n FULL OUTER JOIN f ON n.emailaddress = f.EmailAddress"
)

NORMALIZED_EMAIL_MERGE_SQL = (
    staged_lists_sql()
    + f"SELECT {MERGED_COLUMNS_SQL} FROM n FULL OUTER JOIN f ON lower(n.emailaddress) = lower(f.EmailAddress)"
)

_LATEST_CONTACTS_SQL = NORMALIZED_CONTACTS_SQL.replace(
    "FROM contacts",
    "FROM (SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY versionnumber DESC) = 1)",
)

LEADS_FROM_LATEST_VERSIONS_SQL = (
    staged_lists_sql(_LATEST_CONTACTS_SQL)
    + f"SELECT {MERGED_COLUMNS_SQL} FROM n FULL OUTER JOIN f ON n.emailaddress = f.EmailAddress"
)

LEAD_OVERLAP_COUNTS_SQL = staged_lists_sql() + """,
m AS (SELECT n.contactid, f.CustomerID, n.emailaddress AS ce, f.EmailAddress AS se
      FROM n FULL OUTER JOIN f ON n.emailaddress = f.EmailAddress)
SELECT (SELECT count(*) FROM n) AS contact_rows, (SELECT count(*) FROM f) AS customer_rows,
  (SELECT count(*) FROM m) AS merged_rows,
  (SELECT count(*) FROM m WHERE ce IS NOT NULL AND se IS NOT NULL) AS matched_rows
"""

PREVIEW_MERGED_LEADS_SQL = (
    staged_lists_sql()
    + f", m AS (SELECT {MERGED_COLUMNS_SQL} FROM n FULL OUTER JOIN f ON n.emailaddress = f.EmailAddress)\n"
    + "SELECT * FROM m ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in ["contact_contactid", "sales_CustomerID"] + [c for c in MERGED_LEAD_COLUMNS if c not in ("contact_contactid", "sales_CustomerID")])
    + " LIMIT 20"
)

LEAD_SOURCE_MIX_SQL = staged_lists_sql() + """,
m AS (SELECT CASE WHEN n.contactid IS NOT NULL AND f.CustomerID IS NOT NULL THEN 'both'
                  WHEN n.contactid IS NOT NULL THEN 'contact_only'
                  WHEN f.CustomerID IS NOT NULL THEN 'customer_only' END AS kind
      FROM n FULL OUTER JOIN f ON n.emailaddress = f.EmailAddress)
SELECT kind, count(*) AS rows FROM m WHERE kind IS NOT NULL GROUP BY kind
"""

OVERLAP_BY_COUNTRY_SQL = staged_lists_sql() + """
SELECT n.country AS country, count(*) AS contact_rows, count(f.CustomerID) AS matched_rows
FROM n LEFT JOIN f ON n.emailaddress = f.EmailAddress
WHERE n.contactid IS NOT NULL
GROUP BY n.country
"""

MATCHED_LEADS_SQL = (
    staged_lists_sql() + f"SELECT {MERGED_COLUMNS_SQL} FROM n JOIN f ON n.emailaddress = f.EmailAddress"
)

MISSED_CASE_MATCHES_SQL = staged_lists_sql() + """
SELECT DISTINCT n.contactid, f.CustomerID, n.emailaddress AS contact_email, f.EmailAddress AS customer_email
FROM n JOIN f ON lower(n.emailaddress) = lower(f.EmailAddress)
WHERE n.emailaddress <> f.EmailAddress
"""
