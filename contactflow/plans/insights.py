"""Reporting jobs: companies, domains, shared mailboxes, cities, estimates and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow.functions.keys import email_domain, email_key, name_key, phone_digits
from contactflow.functions.text import first_usable
from contactflow.operators.contacts import contact_slot_values
from contactflow.operators.versions import latest_versions
from contactflow.plans.leads import flattened_customers, normalized_contacts
from contactflow.plans.sqltext import FLAT_CUSTOMERS_SQL, NORMALIZED_CONTACTS_SQL, digits, trimmed
from contactflow.schemas import EMAIL_SLOTS, RANKED_ATTRIBUTES
from contactflow.sources.tables import read_table

SHARED_MAILBOX_CONTACTS = 5
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101
COPY_BLOCK = 10_000
# Steps in which the sampled fraction is set.
DRAWS = 1_000_000_000
QUANTILES = [0.5, 0.9, 0.99]
# Relative accuracy of percentile_approx: rank error at most 1/QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation asked of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01


def top_companies_by_contacts(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The companies with the most phone-consenting contacts, ranked 1..top."""
    per_company = (
        normalized_contacts(spark, source_dir)
        .where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.countDistinct("contactid").alias("contacts"))
    )
    order = [F.desc("contacts"), F.asc("company")]
    best = per_company.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "company", "contacts")


def email_domain_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consenting contacts and customers per e-mail domain (0 when a source has none)."""
    c = (
        normalized_contacts(spark, source_dir)
        .select(email_domain("emailaddress").alias("domain"), "contactid")
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.countDistinct("contactid").alias("contacts"))
    )
    s = (
        read_table(spark, source_dir, "db_customer")
        .select(email_domain("EmailAddress").alias("domain"), "CustomerID")
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.countDistinct("CustomerID").alias("customers"))
    )
    return c.join(s, "domain", "full_outer").select(
        "domain", F.coalesce("contacts", F.lit(0)).alias("contacts"), F.coalesce("customers", F.lit(0)).alias("customers")
    )


def _contact_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """(contactid, e-mail key) of every slot of every contact row, keys NULL-free."""
    slots = contact_slot_values(read_table(spark, source_dir, "contacts"), EMAIL_SLOTS, ["contactid"], "raw")
    return slots.select("contactid", email_key("raw").alias("email")).where(F.col("email").isNotNull())


def shared_mailboxes(spark: SparkSession, source_dir: str, threshold: int = SHARED_MAILBOX_CONTACTS) -> DataFrame:
    """E-mail addresses used by at least ``threshold`` different contacts."""
    return (
        _contact_emails(spark, source_dir)
        .groupBy("email")
        .agg(F.countDistinct("contactid").alias("contacts"))
        .where(F.col("contacts") >= threshold)
    )


def customers_per_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per main-office country and city (no main office: both NULL)."""
    return (
        flattened_customers(spark, source_dir)
        .groupBy(F.col("CountryRegion").alias("country_region"), F.col("City").alias("city"))
        .agg(F.countDistinct("CustomerID").alias("customers"))
    )


def approx_distinct_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct e-mails per source, from HyperLogLog++ sketches merged across tasks."""
    c = _contact_emails(spark, source_dir).agg(
        F.approx_count_distinct("email", DISTINCT_RSD).alias("distinct_emails")
    ).select(F.lit("contacts").alias("source"), "distinct_emails")
    s = (
        read_table(spark, source_dir, "db_customer")
        .select(email_key("EmailAddress").alias("email"))
        .agg(F.approx_count_distinct("email", DISTINCT_RSD).alias("distinct_emails"))
        .select(F.lit("customers").alias("source"), "distinct_emails")
    )
    return c.unionByName(s)


def approx_company_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and upper quantiles of distinct contacts per company."""
    sizes = (
        read_table(spark, source_dir, "contacts")
        .where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.countDistinct("contactid").alias("n"))
    )
    est = sizes.agg(F.percentile_approx("n", QUANTILES, QUANTILE_ACCURACY).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"), F.col("q").alias("contacts"))
    return est.select(F.inline(pairs)).select(
        F.col("quantile").cast("double").alias("quantile"), F.col("contacts").cast("bigint").alias("contacts")
    )


def stratified_contact_sample(
    spark: SparkSession, source_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A reproducible Bernoulli sample of consenting contact rows, the same fraction in every country.

    With one fraction for all strata, keeping each row independently with that probability
    samples every country at that rate, so no per-country pass is needed. The draw depends on a
    row's values, the number of its copy and the seed alone, not on how files or partitions are cut.
    """
    columns = ["contactid", "emailaddress", "phone", "country"]
    groups = normalized_contacts(spark, source_dir).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    # Copies are numbered in blocks, so that no array grows with the number of equal rows.
    last_block = F.floor((F.col("copies") - 1) / COPY_BLOCK)
    blocks = groups.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)).alias("block"))
    first = F.col("block") * COPY_BLOCK + 1
    copies = blocks.select(*columns, F.explode(F.sequence(first, F.least(first + COPY_BLOCK - 1, "copies"))).alias("copy"))
    draw = F.pmod(F.xxhash64(*[F.coalesce(c, F.lit("\0")) for c in columns], "copy", F.lit(seed)), F.lit(DRAWS))
    return copies.where(draw < F.lit(int(fraction * DRAWS))).select(*columns)


def phone_digit_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consenting contacts and customers whose phone numbers have the same digits."""
    c = (
        normalized_contacts(spark, source_dir)
        .select("contactid", phone_digits("phone").alias("phone_digits"))
        .where(F.col("phone_digits").isNotNull())
        .distinct()
    )
    s = (
        read_table(spark, source_dir, "db_customer")
        .select("CustomerID", phone_digits("Phone").alias("phone_digits"))
        .where(F.col("phone_digits").isNotNull())
        .distinct()
    )
    return c.join(s, "phone_digits").select("contactid", "CustomerID", "phone_digits").distinct()


def name_postal_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact-customer pairs whose name keys and postal codes agree."""
    newest = latest_versions(read_table(spark, source_dir, "contacts"), ["lastname", "firstname", *RANKED_ATTRIBUTES["zip"]])
    c = (
        newest.select(
            "contactid",
            name_key("lastname", "firstname").alias("name_key"),
            first_usable(RANKED_ATTRIBUTES["zip"]).alias("postal"),
        )
        .where(F.col("name_key").isNotNull() & F.col("postal").isNotNull() & (F.col("postal") != "Null"))
        .distinct()
    )
    s = (
        flattened_customers(spark, source_dir)
        .select("CustomerID", name_key("LastName", "FirstName").alias("name_key"), F.col("PostalCode").alias("postal"))
        .where(F.col("name_key").isNotNull() & F.col("postal").isNotNull() & (F.col("postal") != "Null"))
        .distinct()
    )
    return c.join(s, ["name_key", "postal"]).select("contactid", "CustomerID").distinct()


def _domain_sql(e: str) -> str:
    d = f"lower({trimmed(f'substr({e}, length({e}) - strpos(reverse({e}), {chr(39)}@{chr(39)}) + 2)')})"
    return f"(CASE WHEN strpos({e}, '@') > 0 THEN NULLIF({d}, '') END)"


TOP_COMPANIES_BY_CONTACTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY contacts DESC, company ASC) AS INTEGER) AS rank, company, contacts FROM (
  SELECT company, count(DISTINCT contactid) AS contacts FROM ({NORMALIZED_CONTACTS_SQL}) n
  WHERE company IS NOT NULL GROUP BY company ORDER BY contacts DESC, company ASC LIMIT 10)
"""

EMAIL_DOMAIN_COUNTS_SQL = f"""
WITH c AS (SELECT {_domain_sql('emailaddress')} AS domain, count(DISTINCT contactid) AS contacts
           FROM ({NORMALIZED_CONTACTS_SQL}) n GROUP BY 1),
s AS (SELECT {_domain_sql('EmailAddress')} AS domain, count(DISTINCT CustomerID) AS customers FROM db_customer GROUP BY 1)
SELECT coalesce(c.domain, s.domain) AS domain, coalesce(c.contacts, 0) AS contacts, coalesce(s.customers, 0) AS customers
FROM (SELECT * FROM c WHERE domain IS NOT NULL) c FULL OUTER JOIN (SELECT * FROM s WHERE domain IS NOT NULL) s ON c.domain = s.domain
"""

SHARED_MAILBOXES_SQL = f"""
WITH e AS (SELECT contactid, NULLIF(lower({trimmed('emailaddress1')}), '') AS email FROM contacts UNION ALL
           SELECT contactid, NULLIF(lower({trimmed('emailaddress2')}), '') FROM contacts UNION ALL
           SELECT contactid, NULLIF(lower({trimmed('emailaddress3')}), '') FROM contacts)
SELECT email, count(DISTINCT contactid) AS contacts FROM e WHERE email IS NOT NULL
GROUP BY email HAVING count(DISTINCT contactid) >= 5
"""

CUSTOMERS_PER_CITY_SQL = f"""
SELECT CountryRegion AS country_region, City AS city, count(DISTINCT CustomerID) AS customers
FROM ({FLAT_CUSTOMERS_SQL}) f GROUP BY 1, 2
"""

PHONE_DIGIT_MATCHES_SQL = f"""
WITH c AS (SELECT contactid, {digits('phone')} AS d FROM ({NORMALIZED_CONTACTS_SQL}) n),
s AS (SELECT CustomerID, {digits('Phone')} AS d FROM db_customer)
SELECT DISTINCT c.contactid, s.CustomerID, c.d AS phone_digits FROM c JOIN s ON c.d = s.d
"""

_NAME_KEY_C = f"lower({trimmed('lastname')}) || substr(lower({trimmed('firstname')}), 1, 1)"
_NAME_KEY_S = f"lower({trimmed('LastName')}) || substr(lower({trimmed('FirstName')}), 1, 1)"

NAME_POSTAL_CANDIDATES_SQL = f"""
WITH c AS (SELECT contactid, {_NAME_KEY_C} AS k,
             COALESCE(NULLIF(address1_postalcode, ''), NULLIF(address2_postalcode, ''), NULLIF(address3_postalcode, ''), 'Null') AS z
           FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY versionnumber DESC) = 1),
s AS (SELECT CustomerID, {_NAME_KEY_S} AS k, PostalCode AS z FROM ({FLAT_CUSTOMERS_SQL}) f)
SELECT DISTINCT c.contactid, s.CustomerID FROM c JOIN s ON c.k = s.k AND c.z = s.z
WHERE c.z <> 'Null' AND s.z <> 'Null'
"""
