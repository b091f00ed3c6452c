"""Column lists and schemas of the contact and sales data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 source fields of a CRM contact record, in the API's order.
CONTACT_FIELDS = [
    "contactid",
    "jobtitle",
    "firstname",
    "lastname",
    "company",
    "donotphone",
    "createdon",
    "emailaddress1",
    "emailaddress2",
    "emailaddress3",
    "address1_line1",
    "address1_line2",
    "address2_line1",
    "address2_line2",
    "address3_line1",
    "address3_line2",
    "address1_city",
    "address2_city",
    "address3_city",
    "address1_stateorprovince",
    "address2_stateorprovince",
    "address3_stateorprovince",
    "address1_postalcode",
    "address2_postalcode",
    "address3_postalcode",
    "address1_country",
    "address2_country",
    "address3_country",
    "telephone1",
    "telephone2",
    "telephone3",
]

# Fields that identify and describe a contact and pass through normalisation unchanged.
CONTACT_BASE_FIELDS = ["contactid", "jobtitle", "firstname", "lastname", "company", "donotphone", "createdon"]

# Version bookkeeping carried by landed records next to the 31 source fields.
CONTACT_VERSION_FIELDS = ["statecode", "modifiedon", "versionnumber"]

# Ranked attributes: output name -> its three slots, best first.
RANKED_ATTRIBUTES = {
    "emailaddress": ["emailaddress1", "emailaddress2", "emailaddress3"],
    "address_line1": ["address1_line1", "address2_line1", "address3_line1"],
    "address_line2": ["address1_line2", "address2_line2", "address3_line2"],
    "city": ["address1_city", "address2_city", "address3_city"],
    "state": ["address1_stateorprovince", "address2_stateorprovince", "address3_stateorprovince"],
    "zip": ["address1_postalcode", "address2_postalcode", "address3_postalcode"],
    "country": ["address1_country", "address2_country", "address3_country"],
    "phone": ["telephone1", "telephone2", "telephone3"],
}

EMAIL_SLOTS = RANKED_ATTRIBUTES["emailaddress"]
PHONE_SLOTS = RANKED_ATTRIBUTES["phone"]

# Text placed in a ranked attribute when none of its slots holds a usable value.
MISSING_VALUE = "Null"

CONTACT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.BooleanType() if name == "donotphone" else T.StringType(), True)
        for name in CONTACT_FIELDS
    ]
)

# A landed record: the 31 fields plus version bookkeeping.
LANDED_CONTACT_SCHEMA = T.StructType(
    CONTACT_SCHEMA.fields
    + [
        T.StructField("statecode", T.IntegerType(), True),
        T.StructField("modifiedon", T.TimestampType(), True),
        T.StructField("versionnumber", T.LongType(), True),
    ]
)

# Normalised contact list (one row per phone-consenting record).
NORMALIZED_CONTACT_COLUMNS = CONTACT_BASE_FIELDS + [
    "emailaddress",
    "address",
    "city",
    "state",
    "zip",
    "country",
    "phone",
    "isDynamics",
]

# Flattened customer list (one row per customer and main office).
FLAT_CUSTOMER_COLUMNS = [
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
    "isSalesLT",
    "Address",
]

CONTACT_PREFIX = "contact_"
SALES_PREFIX = "sales_"

MERGED_LEAD_COLUMNS = [CONTACT_PREFIX + c for c in NORMALIZED_CONTACT_COLUMNS] + [
    SALES_PREFIX + c for c in FLAT_CUSTOMER_COLUMNS
]

# The sales database's tables under their source names, with the raw table names used here.
SALES_TABLES = {
    "Customer": "db_customer",
    "CustomerAddress": "db_customer_address",
    "Address": "db_address",
}

# Types of the columns that aren't text, for lists read back from text files.
STAGED_TYPES = {
    "donotphone": "boolean",
    "CustomerID": "bigint",
    "AddressID": "bigint",
    "NameStyle": "boolean",
    "ModifiedDate": "timestamp",
}

# Every raw table the extract jobs land.
RAW_TABLES = ["contacts", "contact_pages", "db_customer", "db_customer_address", "db_address", "match_labels"]

CONTACT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), True),
        T.StructField("request_path", T.StringType(), True),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Address type of the bridge rows that give a customer its lead-list address.
MAIN_OFFICE = "Main Office"
