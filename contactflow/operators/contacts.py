"""Contact operators: projection, consent filter, ranked-slot resolution, normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.functions.text import concat_address, first_usable
from contactflow.schemas import (
    CONTACT_BASE_FIELDS,
    CONTACT_FIELDS,
    CONTACT_SCHEMA,
    MISSING_VALUE,
    NORMALIZED_CONTACT_COLUMNS,
    RANKED_ATTRIBUTES,
)


def project_contacts(df: DataFrame) -> DataFrame:
    """Cut landed contacts to the 31 source fields in source order.

    Fields absent from the input become typed NULL columns instead of failing the job.
    """
    present = set(df.columns)
    return df.select(
        *[
            F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
            for f in CONTACT_SCHEMA.fields
        ]
    )


def may_phone(flag: str | Column = "donotphone") -> Column:
    """Consent test: the flag reads exactly 'false'; true, NULL and other text fail.

    Casting to text makes the same test work on a boolean and on a string column.
    """
    c = F.col(flag) if isinstance(flag, str) else flag
    return c.cast("string") == F.lit("false")


def consent_filter(df: DataFrame, flag: str = "donotphone") -> DataFrame:
    """Keep contact records that may be phoned.

    On a boolean column the test is written as ``flag = false``, which means the same and
    reaches the Parquet scan as a pushed filter.
    """
    if isinstance(df.schema[flag].dataType, T.BooleanType):
        return df.where(F.col(flag) == F.lit(False))
    return df.where(may_phone(flag))


def resolved_attributes(default: str | None = MISSING_VALUE) -> dict[str, Column]:
    """The eight ranked attributes, each the first usable of its three slots."""
    return {name: first_usable(slots, default) for name, slots in RANKED_ATTRIBUTES.items()}


def resolve_attributes(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Contacts with ``keep`` columns followed by the eight resolved attributes."""
    keep = keep or ["contactid"]
    return df.select(*keep, *[c.alias(n) for n, c in resolved_attributes().items()])


def normalize_contacts(df: DataFrame, default: str | None = MISSING_VALUE) -> DataFrame:
    """Raw contacts to the 15-column normalised list, one row per phone-consenting record.

    Each attribute is chosen on its own from its slots; the address is line 1 and line 2
    joined by a comma, so a contact without lines gets 'Null,Null'. This is one filter and
    one projection: no join and no shuffle.
    """
    attrs = resolved_attributes(default)
    contacts = consent_filter(project_contacts(df))
    return contacts.select(
        *CONTACT_BASE_FIELDS,
        attrs["emailaddress"].alias("emailaddress"),
        concat_address(attrs["address_line1"], attrs["address_line2"]).alias("address"),
        attrs["city"].alias("city"),
        attrs["state"].alias("state"),
        attrs["zip"].alias("zip"),
        attrs["country"].alias("country"),
        attrs["phone"].alias("phone"),
        F.lit("true").alias("isDynamics"),
    ).select(*NORMALIZED_CONTACT_COLUMNS)


def contact_slot_values(df: DataFrame, slots: list[str], keep: list[str], value: str = "value") -> DataFrame:
    """One row per contact row and slot, for slot-wise analyses (NULL slots included)."""
    arr = F.array(*[F.col(s).cast("string") for s in slots])
    return df.select(*keep, F.explode(arr).alias(value))


__all__ = [
    "CONTACT_FIELDS",
    "consent_filter",
    "contact_slot_values",
    "may_phone",
    "normalize_contacts",
    "project_contacts",
    "resolve_attributes",
    "resolved_attributes",
]
