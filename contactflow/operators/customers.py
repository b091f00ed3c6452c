"""Sales-customer operators: staging, main-office bridge rows, address lookups, flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.functions.text import concat_address, stage, trim_control
from contactflow.schemas import FLAT_CUSTOMER_COLUMNS, MAIN_OFFICE


def stage_strings(df: DataFrame) -> DataFrame:
    """Stage every string column (trim code points 0-32, '' as NULL); other types pass."""
    return df.select(
        *[
            stage(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def main_office_rows(bridge: DataFrame, address_type: str = MAIN_OFFICE) -> DataFrame:
    """Bridge rows whose trimmed AddressType equals ``address_type`` exactly (case matters)."""
    trimmed = trim_control("AddressType")
    return bridge.where(trimmed == F.lit(address_type)).withColumn("AddressType", trimmed)


def customer_bridge_join(customers: DataFrame, main_office: DataFrame) -> DataFrame:
    """Customers with the address ids of their main-office rows; customers without one stay.

    The bridge's own ModifiedDate and rowguid are dropped, so the customer's are kept.
    """
    bridge = main_office.select("CustomerID", "AddressID", "AddressType")
    return customers.join(bridge, "CustomerID", "left")


def address_lookup_join(rows: DataFrame, addresses: DataFrame) -> DataFrame:
    """Rows with their postal address by AddressID; NULL parts when it is missing."""
    parts = addresses.select(
        "AddressID", "AddressLine1", "AddressLine2", "City", "StateProvince", "PostalCode", "CountryRegion"
    )
    return rows.join(parts, "AddressID", "left")


def flatten_customers(customers: DataFrame, bridge: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per customer and main office, with the office's address as flat columns.

    Every string is staged first. A customer without a counted main office keeps one row
    with NULL address parts and Address ''. The bridge filter runs before the left join,
    so other address types never drop a customer.
    """
    customers = stage_strings(customers)
    bridge = main_office_rows(stage_strings(bridge))
    addresses = stage_strings(addresses)
    joined = address_lookup_join(customer_bridge_join(customers, bridge), addresses)
    return joined.select(
        "CustomerID",
        "Title",
        "FirstName",
        "LastName",
        "EmailAddress",
        "CompanyName",
        "ModifiedDate",
        "City",
        "StateProvince",
        "PostalCode",
        "CountryRegion",
        "Phone",
        F.lit("true").alias("isSalesLT"),
        concat_address("AddressLine1", "AddressLine2").alias("Address"),
    ).select(*FLAT_CUSTOMER_COLUMNS)
