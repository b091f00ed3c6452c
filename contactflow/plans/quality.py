"""Data-quality jobs: profiles of the raw tables and records the lead list cannot use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactflow.operators import profiles
from contactflow.operators.versions import latest_versions
from contactflow.plans.sqltext import trimmed
from contactflow.schemas import CONTACT_FIELDS, EMAIL_SLOTS, PHONE_SLOTS
from contactflow.sources.tables import read_table


def contact_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each contact source field is NULL, '', blank, 'Null', and its distinct values."""
    return profiles.column_profile(read_table(spark, source_dir, "contacts"))


def slot_usage_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many records take each ranked attribute from slot 1, 2, 3 or none (0)."""
    return profiles.slot_usage(read_table(spark, source_dir, "contacts"))


def createdon_format_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact creation times counted by their text format."""
    return profiles.createdon_formats(read_table(spark, source_dir, "contacts"))


def contact_record_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records with unknown consent, no usable e-mail or no usable phone."""
    return profiles.record_quarantine(read_table(spark, source_dir, "contacts"))


def unreachable_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contacts whose newest record has no usable e-mail and no usable phone."""
    cols = ["donotphone", *EMAIL_SLOTS, *PHONE_SLOTS]
    return profiles.unreachable(latest_versions(read_table(spark, source_dir, "contacts"), cols))


def duplicate_landed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact records landed more than once (rows equal in every column)."""
    return profiles.duplicate_rows(read_table(spark, source_dir, "contacts"))


def address_type_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw address-type spellings, their counts, and whether the main-office rule accepts them."""
    return profiles.address_type_variants(read_table(spark, source_dir, "db_customer_address"))


def orphan_bridge_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge rows pointing at a customer or an address that does not exist."""
    return profiles.orphan_bridge_rows(
        read_table(spark, source_dir, "db_customer"),
        read_table(spark, source_dir, "db_customer_address"),
        read_table(spark, source_dir, "db_address"),
    )


def customers_without_main_office(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that get no main-office address, with a near-miss flag."""
    return profiles.customers_without_main_office(
        read_table(spark, source_dir, "db_customer"),
        read_table(spark, source_dir, "db_customer_address"),
        read_table(spark, source_dir, "db_address"),
    )


CONTACT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
  count(*) FILTER (WHERE CAST({c} AS VARCHAR) = '') AS empties,
  count(*) FILTER (WHERE length(CAST({c} AS VARCHAR)) > 0 AND {trimmed(f'CAST({c} AS VARCHAR)')} = '') AS blanks,
  count(*) FILTER (WHERE CAST({c} AS VARCHAR) = 'Null') AS null_words,
  count(DISTINCT {c}) AS distinct_values FROM contacts"""
    for c in CONTACT_FIELDS
)

_SLOTS = {
    "emailaddress": ["emailaddress1", "emailaddress2", "emailaddress3"],
    "address_line1": ["address1_line1", "address2_line1", "address3_line1"],
    "address_line2": ["address1_line2", "address2_line2", "address3_line2"],
    "city": ["address1_city", "address2_city", "address3_city"],
    "state": ["address1_stateorprovince", "address2_stateorprovince", "address3_stateorprovince"],
    "zip": ["address1_postalcode", "address2_postalcode", "address3_postalcode"],
    "country": ["address1_country", "address2_country", "address3_country"],
    "phone": ["telephone1", "telephone2", "telephone3"],
}

SLOT_USAGE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS attribute, CASE WHEN coalesce({s[0]}, '') <> '' THEN 1
  WHEN coalesce({s[1]}, '') <> '' THEN 2 WHEN coalesce({s[2]}, '') <> '' THEN 3 ELSE 0 END AS slot,
  count(*) AS rows FROM contacts GROUP BY 2"""
    for a, s in _SLOTS.items()
)

CREATEDON_FORMAT_CHECK_SQL = r"""
SELECT CASE WHEN createdon IS NULL THEN 'null'
  WHEN regexp_full_match(createdon, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN 'iso'
  WHEN regexp_full_match(createdon, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN 'us'
  ELSE 'other' END AS format, count(*) AS rows
FROM contacts GROUP BY 1
"""

CONTACT_RECORD_QUARANTINE_SQL = """
SELECT contactid, versionnumber, r AS reasons FROM (
  SELECT contactid, versionnumber, list_filter([
    CASE WHEN donotphone IS NULL THEN 'consent_unknown' END,
    CASE WHEN coalesce(emailaddress1, '') = '' AND coalesce(emailaddress2, '') = '' AND coalesce(emailaddress3, '') = '' THEN 'no_email' END,
    CASE WHEN coalesce(telephone1, '') = '' AND coalesce(telephone2, '') = '' AND coalesce(telephone3, '') = '' THEN 'no_phone' END
  ], lambda x: x IS NOT NULL) AS r FROM contacts) WHERE len(r) > 0
"""

_SUBST = " AND ".join(
    f"coalesce({trimmed(c)}, '') = ''"
    for c in ["emailaddress1", "emailaddress2", "emailaddress3", "telephone1", "telephone2", "telephone3"]
)

UNREACHABLE_CONTACTS_SQL = f"""
SELECT contactid, versionnumber, donotphone FROM (
  SELECT * FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY versionnumber DESC) = 1)
WHERE {_SUBST}
"""

DUPLICATE_LANDED_ROWS_SQL = """
SELECT contactid, versionnumber, count(*) AS copies FROM contacts
GROUP BY ALL HAVING count(*) > 1
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(CONTACT_FIELDS + ["statecode", "modifiedon", "versionnumber"]))

ADDRESS_TYPE_VARIANTS_SQL = f"""
SELECT AddressType AS address_type, count(*) AS rows,
  coalesce({trimmed('AddressType')} = 'Main Office', false) AS accepted
FROM db_customer_address GROUP BY AddressType
"""

ORPHAN_BRIDGE_ROWS_SQL = """
SELECT b.CustomerID, b.AddressID, b.AddressType,
  NOT EXISTS (SELECT 1 FROM db_customer c WHERE c.CustomerID = b.CustomerID) AS missing_customer,
  NOT EXISTS (SELECT 1 FROM db_address a WHERE a.AddressID = b.AddressID) AS missing_address
FROM db_customer_address b
WHERE NOT EXISTS (SELECT 1 FROM db_customer c WHERE c.CustomerID = b.CustomerID)
   OR NOT EXISTS (SELECT 1 FROM db_address a WHERE a.AddressID = b.AddressID)
"""

CUSTOMERS_WITHOUT_MAIN_OFFICE_SQL = f"""
WITH r AS (
  SELECT b.CustomerID,
    ({trimmed('b.AddressType')} = 'Main Office' AND a.AddressID IS NOT NULL) AS counted,
    lower({trimmed('b.AddressType')}) = 'main office' AS loose
  FROM db_customer_address b LEFT JOIN (SELECT DISTINCT AddressID FROM db_address) a ON a.AddressID = b.AddressID)
SELECT c.CustomerID, count(r.CustomerID) AS bridge_rows,
  coalesce(bool_or(r.loose AND NOT r.counted), false) AS near_miss
FROM db_customer c LEFT JOIN r ON r.CustomerID = c.CustomerID
GROUP BY c.CustomerID
HAVING NOT coalesce(bool_or(r.counted), false)
"""
