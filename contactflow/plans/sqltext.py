"""Helpers for the DuckDB SQL statements that state each job's expected result; tests run them."""

from __future__ import annotations

# Pattern matching code points 0-32 at either end of a value.
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


# DuckDB: a fetch is good when its status is 200 and its body is one JSON object whose
# ``value`` member is an array.
GOOD_FETCH_SQL = """status_code = 200 AND json_valid(body)
  AND regexp_matches(body, '^[ \\t\\r\\n]*\\{[\\s\\S]*\\}[ \\t\\r\\n]*$')
  AND json_type(CASE WHEN json_valid(body) THEN body END, '$.value') = 'ARRAY'"""


def staged(expr: str) -> str:
    """DuckDB: text trimmed of code points 0-32 at both ends, '' as NULL."""
    return f"NULLIF(regexp_replace(CAST({expr} AS VARCHAR), '{EDGE_CONTROL}', '', 'g'), '')"


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '{EDGE_CONTROL}', '', 'g')"


def first_of(*slots: str) -> str:
    """DuckDB: first slot neither NULL nor '', else 'Null'."""
    return "COALESCE(" + ", ".join(f"NULLIF({s}, '')" for s in slots) + ", 'Null')"


def digits(expr: str) -> str:
    d = f"regexp_replace({expr}, '[^0-9]', '', 'g')"
    n = f"(CASE WHEN length({d}) = 11 AND starts_with({d}, '1') THEN substr({d}, 2) ELSE {d} END)"
    return f"(CASE WHEN length({n}) >= 7 THEN {n} END)"


NORMALIZED_CONTACTS_SQL = f"""
SELECT contactid, jobtitle, firstname, lastname, company, donotphone, createdon,
  {first_of('emailaddress1', 'emailaddress2', 'emailaddress3')} AS emailaddress,
  {first_of('address1_line1', 'address2_line1', 'address3_line1')} || ',' ||
  {first_of('address1_line2', 'address2_line2', 'address3_line2')} AS address,
  {first_of('address1_city', 'address2_city', 'address3_city')} AS city,
  {first_of('address1_stateorprovince', 'address2_stateorprovince', 'address3_stateorprovince')} AS state,
  {first_of('address1_postalcode', 'address2_postalcode', 'address3_postalcode')} AS zip,
  {first_of('address1_country', 'address2_country', 'address3_country')} AS country,
  {first_of('telephone1', 'telephone2', 'telephone3')} AS phone,
  'true' AS isDynamics
FROM contacts
WHERE CAST(donotphone AS VARCHAR) = 'false'
"""

FLAT_CUSTOMERS_SQL = f"""
WITH c AS (
  SELECT CustomerID, {staged('Title')} AS Title, {staged('FirstName')} AS FirstName,
    {staged('LastName')} AS LastName, {staged('EmailAddress')} AS EmailAddress,
    {staged('CompanyName')} AS CompanyName, ModifiedDate, {staged('Phone')} AS Phone
  FROM db_customer),
b AS (
  SELECT CustomerID, AddressID FROM db_customer_address
  WHERE {staged('AddressType')} = 'Main Office'),
a AS (
  SELECT AddressID, {staged('AddressLine1')} AS AddressLine1, {staged('AddressLine2')} AS AddressLine2,
    {staged('City')} AS City, {staged('StateProvince')} AS StateProvince,
    {staged('PostalCode')} AS PostalCode, {staged('CountryRegion')} AS CountryRegion
  FROM db_address)
SELECT c.CustomerID, c.Title, c.FirstName, c.LastName, c.EmailAddress, c.CompanyName, c.ModifiedDate,
  a.City, a.StateProvince, a.PostalCode, a.CountryRegion, c.Phone, 'true' AS isSalesLT,
  concat_ws(',', a.AddressLine1, a.AddressLine2) AS Address
FROM c LEFT JOIN b ON c.CustomerID = b.CustomerID LEFT JOIN a ON b.AddressID = a.AddressID
"""

_CONTACT_COLS = [
    "contactid", "jobtitle", "firstname", "lastname", "company", "donotphone", "createdon",
    "emailaddress", "address", "city", "state", "zip", "country", "phone", "isDynamics",
]
_SALES_COLS = [
    "CustomerID", "Title", "FirstName", "LastName", "EmailAddress", "CompanyName", "ModifiedDate",
    "City", "StateProvince", "PostalCode", "CountryRegion", "Phone", "isSalesLT", "Address",
]


def staged_lists_sql(contacts_sql: str = NORMALIZED_CONTACTS_SQL) -> str:
    """CTEs ``n`` (staged normalised contacts) and ``f`` (staged flattened customers)."""
    n_cols = ", ".join(
        (c if c == "donotphone" else f"{staged(c)} AS {c}") for c in _CONTACT_COLS
    )
    f_cols = ", ".join(
        (c if c in ("CustomerID", "ModifiedDate") else f"{staged(c)} AS {c}") for c in _SALES_COLS
    )
    return (
        f"WITH n0 AS ({contacts_sql}), f0 AS ({FLAT_CUSTOMERS_SQL}),\n"
        f"n AS (SELECT {n_cols} FROM n0),\nf AS (SELECT {f_cols} FROM f0)\n"
    )


MERGED_COLUMNS_SQL = ", ".join(
    [f"n.{c} AS contact_{c}" for c in _CONTACT_COLS] + [f"f.{c} AS sales_{c}" for c in _SALES_COLS]
)
