"""Identity jobs: people across both lists, and households among customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.keys import email_key, national_digits, only_digits, phone_digits
from contactflow.functions.text import stage
from contactflow.operators.graph import cluster_records, join_splitting, linked_components
from contactflow.operators.pages import unwrap_records
from contactflow.operators.versions import latest_versions
from contactflow.schemas import EMAIL_SLOTS, PHONE_SLOTS
from contactflow.session import cut_lineage
from contactflow.sources.tables import read_table

# An e-mail or phone used by this many different contacts is shared and links nobody.
SHARED_ATTRIBUTE_CONTACTS = 5


CONTACT, CUSTOMER = "contact:", "customer:"


def _is_contact() -> Column:
    return F.col("node").startswith(CONTACT)


def _nodes(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """``node`` of every row that has an id."""
    return contacts.where(F.col("contactid").isNotNull()).select(F.concat(F.lit(CONTACT), "contactid").alias("node")).unionByName(
        customers.where(F.col("CustomerID").isNotNull()).select(F.concat(F.lit(CUSTOMER), F.col("CustomerID").cast("string")).alias("node"))
    )


def _links(rows: DataFrame, prefix: str, key: str, emails: list[str], phones: list[str]) -> DataFrame:
    """``(node, attr)`` for every e-mail and phone of each row; rows of one node may repeat them."""
    # The costly text work has a projection of its own, so that Spark does it once for each value.
    cleaned = rows.where(F.col(key).isNotNull()).select(
        F.concat(F.lit(prefix), F.col(key).cast("string")).alias("node"), *[email_key(c).alias(c) for c in emails], *[only_digits(c).alias(c) for c in phones]
    )
    keys = [F.concat(F.lit("e:"), c) for c in emails] + [F.concat(F.lit("p:"), national_digits(c)) for c in phones]
    return cleaned.select("node", F.explode(F.array_compact(F.array(*keys))).alias("attr"))


def _contact_links(contacts: DataFrame) -> DataFrame:
    return _links(contacts, CONTACT, "contactid", EMAIL_SLOTS, PHONE_SLOTS)


def _customer_links(customers: DataFrame) -> DataFrame:
    return _links(customers, CUSTOMER, "CustomerID", ["EmailAddress"], ["Phone"])


def people(contacts: DataFrame, customers: DataFrame, threshold: int = SHARED_ATTRIBUTE_CONTACTS) -> DataFrame:
    """``(node_type, node_id, cluster_id)`` of every contact and customer; a cluster is one person."""
    links = _contact_links(contacts).unionByName(_customer_links(customers)).distinct()
    # Each contact has an attribute once, so a plain count is the number of contacts using it.
    clusters = cluster_records(_nodes(contacts, customers), links, F.count_if(_is_contact()) < threshold)
    parts = F.split(F.col("node"), ":", 2)
    return clusters.select(
        parts.getItem(0).alias("node_type"), parts.getItem(1).alias("node_id"), F.col("cluster").alias("cluster_id")
    )


def lead_identity_clusters(
    spark: SparkSession, source_dir: str, threshold: int = SHARED_ATTRIBUTE_CONTACTS
) -> DataFrame:
    """Contacts and customers grouped into people through shared personal e-mails and phones."""
    return people(read_table(spark, source_dir, "contacts"), read_table(spark, source_dir, "db_customer"), threshold)


def changed_person_ids(
    contacts: DataFrame, arrived: DataFrame, customers: DataFrame, threshold: int = SHARED_ATTRIBUTE_CONTACTS
) -> DataFrame:
    """Which person ids change when the ``arrived`` contact records join ``contacts``, and for how many records.

    Persons may merge through a new shared e-mail or phone, and split when one becomes too widely used to link
    anybody. Contacts that only ``arrived`` knows had no id before and are left out.

    The persons before and after are those of :func:`people`. Most links are the same both times, so the groups
    that these make are found once, and only they are joined further by the links of one time alone.
    """
    known = _contact_links(contacts).unionByName(_customer_links(customers)).withColumn("new", F.lit(False))
    links = known.unionByName(_contact_links(arrived).withColumn("new", F.lit(True))).groupBy("node", "attr").agg(F.min("new").alias("new"))
    known_node = F.when(~F.col("new"), F.col("node"))
    roots = links.groupBy("attr").agg(
        F.coalesce(F.min(known_node), F.min("node")).alias("root"), F.count(F.lit(1)).alias("links"),
        (F.count_if(_is_contact() & ~F.col("new")) < threshold).alias("before"), (F.count_if(_is_contact()) < threshold).alias("after"),
    ).where((F.col("links") > 1) & F.col("before")).drop("links")
    edges = cut_lineage(join_splitting(links, roots, "attr").select(
        F.col("node").alias("u"), F.col("root").alias("v"), (F.col("before") & ~F.col("new")).alias("before"), "after"
    ))
    always = F.col("before") & F.col("after")
    groups = cut_lineage(linked_components(edges.where(always)).select(F.col("vertex").alias("node"), F.col("component").alias("group")))

    once = edges.where(F.col("before") != F.col("after"))
    for end in ("u", "v"):
        ends = groups.select(F.col("node").alias(end), "group")
        once = once.join(ends, end, "left").withColumn(end, F.struct("after", F.coalesce("group", end).alias("group"))).drop("group")
    joined = linked_components(once)
    before, after = (
        joined.where(F.col("vertex.after") == late).select(F.col("vertex.group").alias("group"), F.col("component.group").alias(person))
        for late, person in ((False, "person_before"), (True, "person_after"))
    )
    persons = before.join(after, "group", "full_outer").select("group", *[F.coalesce(c, "group").alias(c) for c in ("person_before", "person_after")])
    moved = persons.where(F.col("person_before") != F.col("person_after")).join(groups, "group", "left")
    # A record outside all groups stands for itself; it may be a contact that has only arrived.
    records = moved.withColumn("node", F.coalesce("node", "group")).join(_nodes(contacts, customers), "node", "left_semi")
    return records.groupBy("person_before", "person_after").agg(F.count(F.lit(1)).alias("records"))


def person_id_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person ids that changed with the contact records of the API's pages."""
    contacts, pages, customers = (read_table(spark, source_dir, name) for name in ("contacts", "contact_pages", "db_customer"))
    return changed_person_ids(contacts, unwrap_records(pages), customers)


def golden_leads(contacts: DataFrame, customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per cluster, each attribute from the newest record of the cluster that has it.

    ``clusters`` comes from :func:`lead_identity_clusters` over the same tables. Of a contact only the newest
    version counts. Equally new records are taken in the order of their nodes. Everything is chosen in one
    aggregation, which Spark starts before the shuffle.
    """
    newest = latest_versions(contacts, ["firstname", "lastname", "company", "modifiedon", "donotphone", *EMAIL_SLOTS, *PHONE_SLOTS])
    first_staged = lambda slots: F.coalesce(*map(stage, slots))
    records = newest.select(
        F.lit("contact").alias("node_type"), F.col("contactid").alias("node_id"), *[stage(c).alias(c) for c in ("firstname", "lastname", "company")],
        first_staged(EMAIL_SLOTS).alias("email"), first_staged(PHONE_SLOTS).alias("phone"), F.col("modifiedon").alias("changed"), "donotphone",
    ).unionByName(customers.where(F.col("CustomerID").isNotNull()).select(
        F.lit("customer").alias("node_type"), F.col("CustomerID").cast("string").alias("node_id"), stage("FirstName").alias("firstname"),
        stage("LastName").alias("lastname"), stage("CompanyName").alias("company"), stage("EmailAddress").alias("email"), stage("Phone").alias("phone"),
        F.col("ModifiedDate").alias("changed"), F.lit(False).alias("donotphone"),
    ))
    # Smaller is newer; a record without a time comes last.
    age = F.struct(F.coalesce(-F.unix_micros("changed"), F.lit(2**63 - 1)), F.concat_ws(":", "node_type", "node_id"))
    chosen = [F.min_by(c, F.when(F.col(c).isNotNull(), age)).alias(c) for c in ("firstname", "lastname", "company", "email", "phone")]
    return records.join(clusters, ["node_type", "node_id"]).groupBy("cluster_id").agg(
        *chosen, F.count_if(F.col("node_type") == "contact").alias("contacts"), F.count_if(F.col("node_type") == "customer").alias("customers"),
        F.coalesce(F.bool_or("donotphone"), F.lit(False)).alias("refuses_phone"),
    )


def golden_lead_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person, put together from all contacts and customers that stand for them."""
    tables = (read_table(spark, source_dir, name) for name in ("contacts", "db_customer"))
    return golden_leads(*tables, lead_identity_clusters(spark, source_dir))


def household_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers grouped into households sharing an address or a phone number."""
    customers = read_table(spark, source_dir, "db_customer").where(F.col("CustomerID").isNotNull())
    bridge = read_table(spark, source_dir, "db_customer_address").where(F.col("AddressID").isNotNull())
    node = F.struct(F.lit(0).alias("kind"), F.col("CustomerID").alias("id"), F.lit("").alias("key"))
    nodes = customers.select(node.alias("node"))
    address_links = bridge.join(customers.select("CustomerID"), "CustomerID", "left_semi").select(
        node.alias("node"),
        F.struct(F.lit(1).alias("kind"), F.col("AddressID").alias("id"), F.lit("").alias("key")).alias("attr"),
    )
    phone_links = customers.select(
        node.alias("node"),
        F.struct(F.lit(2).alias("kind"), F.lit(0).cast("bigint").alias("id"), phone_digits("Phone").alias("key")).alias("attr"),
    ).where(F.col("attr.key").isNotNull())
    links = address_links.unionByName(phone_links).distinct()
    clusters = cluster_records(nodes, links)
    households = clusters.select(F.col("node.id").alias("CustomerID"), F.col("cluster.id").alias("household_id"))
    sizes = households.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size"))
    return households.join(sizes, "household_id").select("CustomerID", "household_id", "household_size")
