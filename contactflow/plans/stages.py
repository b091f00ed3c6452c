"""The lead pipeline's building blocks as jobs of their own, for inspection and testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactflow.operators import contacts as contact_ops
from contactflow.operators import customers as customer_ops
from contactflow.plans.sqltext import first_of, trimmed
from contactflow.sources.tables import read_table


def contact_field_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed contacts cut down to the 31 source fields in source order."""
    return contact_ops.project_contacts(read_table(spark, source_dir, "contacts"))


def phone_consent_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact records that may be phoned (donotphone is false)."""
    return contact_ops.consent_filter(read_table(spark, source_dir, "contacts")).select(
        "contactid", "donotphone", "emailaddress1", "telephone1", "modifiedon", "versionnumber"
    )


def main_office_bridge_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge rows marking a customer's main office, AddressType shown trimmed."""
    return customer_ops.main_office_rows(read_table(spark, source_dir, "db_customer_address")).select(
        "CustomerID", "AddressID", "AddressType", "rowguid", "ModifiedDate"
    )


def customer_bridge_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer with the address ids of its main-office rows (or NULL)."""
    customers = read_table(spark, source_dir, "db_customer").select(
        "CustomerID", "FirstName", "LastName", "EmailAddress", "ModifiedDate"
    )
    return customer_ops.customer_bridge_join(customers, main_office_bridge_rows(spark, source_dir))


def address_lookup_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-to-address rows with their postal address, NULL parts when it is missing."""
    rows = customer_bridge_join(spark, source_dir).select("CustomerID", "AddressID", "ModifiedDate")
    return customer_ops.address_lookup_join(rows, read_table(spark, source_dir, "db_address")).select(
        "CustomerID",
        "AddressID",
        "ModifiedDate",
        "AddressLine1",
        "AddressLine2",
        "City",
        "StateProvince",
        "PostalCode",
        "CountryRegion",
    )


def contact_attribute_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every contact record's eight ranked attributes, each from its first usable slot."""
    return contact_ops.resolve_attributes(read_table(spark, source_dir, "contacts"), ["contactid", "versionnumber"])


CONTACT_FIELD_PROJECTION_SQL = """
SELECT contactid, jobtitle, firstname, lastname, company, donotphone, createdon,
  emailaddress1, emailaddress2, emailaddress3, address1_line1, address1_line2, address2_line1,
  address2_line2, address3_line1, address3_line2, address1_city, address2_city, address3_city,
  address1_stateorprovince, address2_stateorprovince, address3_stateorprovince,
  address1_postalcode, address2_postalcode, address3_postalcode,
  address1_country, address2_country, address3_country, telephone1, telephone2, telephone3
FROM contacts
"""

PHONE_CONSENT_FILTER_SQL = """
SELECT contactid, donotphone, emailaddress1, telephone1, modifiedon, versionnumber
FROM contacts WHERE CAST(donotphone AS VARCHAR) = 'false'
"""

MAIN_OFFICE_BRIDGE_ROWS_SQL = f"""
SELECT CustomerID, AddressID, {trimmed('AddressType')} AS AddressType, rowguid, ModifiedDate
FROM db_customer_address WHERE {trimmed('AddressType')} = 'Main Office'
"""

CUSTOMER_BRIDGE_JOIN_SQL = f"""
WITH b AS ({MAIN_OFFICE_BRIDGE_ROWS_SQL})
SELECT c.CustomerID, c.FirstName, c.LastName, c.EmailAddress, c.ModifiedDate, b.AddressID, b.AddressType
FROM db_customer c LEFT JOIN b ON c.CustomerID = b.CustomerID
"""

ADDRESS_LOOKUP_JOIN_SQL = f"""
WITH r AS ({CUSTOMER_BRIDGE_JOIN_SQL})
SELECT r.CustomerID, r.AddressID, r.ModifiedDate, a.AddressLine1, a.AddressLine2, a.City,
  a.StateProvince, a.PostalCode, a.CountryRegion
FROM r LEFT JOIN db_address a ON r.AddressID = a.AddressID
"""

CONTACT_ATTRIBUTE_RESOLUTION_SQL = f"""
SELECT contactid, versionnumber,
  {first_of('emailaddress1', 'emailaddress2', 'emailaddress3')} AS emailaddress,
  {first_of('address1_line1', 'address2_line1', 'address3_line1')} AS address_line1,
  {first_of('address1_line2', 'address2_line2', 'address3_line2')} AS address_line2,
  {first_of('address1_city', 'address2_city', 'address3_city')} AS city,
  {first_of('address1_stateorprovince', 'address2_stateorprovince', 'address3_stateorprovince')} AS state,
  {first_of('address1_postalcode', 'address2_postalcode', 'address3_postalcode')} AS zip,
  {first_of('address1_country', 'address2_country', 'address3_country')} AS country,
  {first_of('telephone1', 'telephone2', 'telephone3')} AS phone
FROM contacts
"""
