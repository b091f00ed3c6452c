"""Clusters checked against a union-find over links computed independently in DuckDB."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from contactflow.operators.graph import connected_components
from contactflow.operators.pages import unwrap_records
from contactflow.plans import identity
from contactflow.schemas import EMAIL_SLOTS, PHONE_SLOTS
from contactflow.sources.tables import read_table
from tests.oracle import data_dir, duck

TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def digits_sql(e):
    d = f"regexp_replace({e}, '[^0-9]', '', 'g')"
    n = f"(CASE WHEN length({d}) = 11 AND starts_with({d}, '1') THEN substr({d}, 2) ELSE {d} END)"
    return f"(CASE WHEN length({n}) >= 7 THEN {n} END)"


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for node, attr in links:
        by_attr.setdefault(attr, []).append(node)
    for members in by_attr.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_lead_identity_clusters_match_union_find(spark, dataset):
    d = data_dir(dataset)
    con = duck(d)
    def email(e):
        return "NULLIF(lower(" + TRIM.format(e) + "), '')"

    rows = con.execute(
        f"""
        WITH cl AS (
          SELECT DISTINCT 'contact:' || contactid AS node, contactid, 'e' || {email('x')} AS attr
          FROM contacts, unnest([emailaddress1, emailaddress2, emailaddress3]) t(x) WHERE contactid IS NOT NULL
          UNION SELECT DISTINCT 'contact:' || contactid, contactid, 'p' || {digits_sql('x')}
          FROM contacts, unnest([telephone1, telephone2, telephone3]) t(x) WHERE contactid IS NOT NULL),
        sl AS (
          SELECT 'customer:' || CustomerID AS node, NULL AS contactid, 'e' || {email('EmailAddress')} AS attr FROM db_customer
          UNION ALL SELECT 'customer:' || CustomerID, NULL, 'p' || {digits_sql('Phone')} FROM db_customer),
        l AS (SELECT * FROM cl WHERE attr IS NOT NULL UNION ALL SELECT * FROM sl WHERE attr IS NOT NULL),
        ok AS (SELECT attr FROM l GROUP BY attr HAVING count(DISTINCT contactid) < 5)
        SELECT DISTINCT node, attr FROM l WHERE attr IN (SELECT attr FROM ok)
        """
    ).fetchall()
    nodes = [r[0] for r in con.execute(
        "SELECT DISTINCT 'contact:' || contactid FROM contacts WHERE contactid IS NOT NULL "
        "UNION SELECT 'customer:' || CustomerID FROM db_customer"
    ).fetchall()]
    expected = union_find(nodes, rows)
    got = {f"{r.node_type}:{r.node_id}": r.cluster_id for r in identity.lead_identity_clusters(spark, d).collect()}
    assert got == expected
    assert len(set(expected.values())) < len(expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_household_clusters_match_union_find(spark, dataset):
    d = data_dir(dataset)
    con = duck(d)
    nodes = [r[0] for r in con.execute("SELECT CustomerID FROM db_customer").fetchall()]
    links = con.execute(
        f"""
        SELECT b.CustomerID, 'a' || b.AddressID FROM db_customer_address b
        WHERE b.CustomerID IN (SELECT CustomerID FROM db_customer) AND b.AddressID IS NOT NULL
        UNION ALL SELECT CustomerID, 'p' || {digits_sql('Phone')} FROM db_customer WHERE {digits_sql('Phone')} IS NOT NULL
        """
    ).fetchall()
    expected = union_find(nodes, links)
    sizes = {}
    for n, h in expected.items():
        sizes[h] = sizes.get(h, 0) + 1
    got = {r.CustomerID: (r.household_id, r.household_size) for r in identity.household_clusters(spark, d).collect()}
    assert got == {n: (h, sizes[h]) for n, h in expected.items()}


def test_components_of_a_long_chain_and_a_star(spark):
    # made-up graph for the test: a 200-vertex path and a 300-leaf star
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1001 + i) for i in range(300)]
    edges = spark.createDataFrame(chain + star, "u long, v long")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert all(got[i] == 0 for i in range(201))
    assert all(got[1000 + i] == 1000 for i in range(301))
    assert len(got) == 201 + 301


def _newest_values(rows):
    """Each attribute from the newest record that has it, record by record."""
    trim = lambda v: (v or "").strip("".join(map(chr, range(33)))) or None
    out = []
    for name in ("firstname", "lastname", "company", "email", "phone"):
        usable = [(-r["changed"], f"{r['type']}:{r['id']}".encode(), next(filter(None, map(trim, r[name])))) for r in rows if any(map(trim, r[name]))]
        out.append(min(usable)[2] if usable else None)
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_golden_list_takes_newest_values(spark, dataset):
    d = data_dir(dataset)
    got = {r.cluster_id: tuple(r)[1:] for r in identity.golden_lead_list(spark, d).collect()}
    cluster = {(r.node_type, r.node_id): r.cluster_id for r in identity.lead_identity_clusters(spark, d).collect()}
    con, people = duck(d), {}
    newest = con.execute(f"SELECT contactid, firstname, lastname, company, {', '.join(EMAIL_SLOTS + PHONE_SLOTS)}, epoch_us(modifiedon), donotphone "
                         "FROM contacts QUALIFY row_number() OVER (PARTITION BY contactid ORDER BY versionnumber DESC) = 1").fetchall()
    for i, first, last, company, *slots, changed, refuses in newest:
        record = {"type": "contact", "id": i, "firstname": [first], "lastname": [last], "company": [company], "email": slots[:3], "phone": slots[3:], "changed": changed, "refuses": bool(refuses)}
        people.setdefault(cluster["contact", i], []).append(record)
    for i, first, last, company, email, phone, changed in con.execute("SELECT CustomerID, FirstName, LastName, CompanyName, EmailAddress, Phone, epoch_us(ModifiedDate) FROM db_customer").fetchall():
        record = {"type": "customer", "id": i, "firstname": [first], "lastname": [last], "company": [company], "email": [email], "phone": [phone], "changed": changed, "refuses": False}
        people.setdefault(cluster["customer", str(i)], []).append(record)
    assert got == {
        key: (*_newest_values(rows), sum(r["type"] == "contact" for r in rows), sum(r["type"] == "customer" for r in rows), any(r["refuses"] for r in rows))
        for key, rows in people.items()
    }


def test_person_ids_change_when_records_arrive(spark):
    # Made-up contacts: b and c are tied by the new version of c; f makes a phone too widely used to tie anybody.
    fields = ["contactid", *EMAIL_SLOTS, *PHONE_SLOTS]
    rows = lambda *records: spark.createDataFrame([[r.get(f) for f in fields] for r in records], ", ".join(f"{f} string" for f in fields))
    mail, phone = EMAIL_SLOTS[0], PHONE_SLOTS[0]
    shared = [{"contactid": f"d{i}", phone: "555 010 0000"} for i in range(4)]
    contacts = rows({"contactid": "b", mail: "b@example.com"}, {"contactid": "c", mail: "c@example.com"}, *shared)
    customers = spark.createDataFrame([(1, "C@example.com", None)], "CustomerID bigint, EmailAddress string, Phone string")
    tying, spreading, unnamed = {"contactid": "c", mail: "b@example.com"}, {"contactid": "f", phone: "5550100000"}, {mail: "b@example.com"}
    changed = lambda *arrived: sorted(map(tuple, identity.changed_person_ids(contacts, rows(*arrived), customers).collect()))

    assert changed(unnamed) == []
    assert changed(tying) == changed(tying, tying, unnamed) == [("contact:c", "contact:b", 2)]
    assert changed(spreading) == [("contact:d0", f"contact:d{i}", 1) for i in (1, 2, 3)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_person_id_changes_follow_the_clusters(spark, dataset):
    d = data_dir(dataset)
    known = {(r.node_type, r.node_id): r.cluster_id for r in identity.lead_identity_clusters(spark, d).collect()}
    changes = identity.person_id_changes(spark, d).collect()
    assert {r.person_before for r in changes} <= set(known.values())
    assert all(r.person_before != r.person_after and r.records > 0 for r in changes)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_person_id_changes_compare_the_persons_of_both_times(spark, dataset):
    d = data_dir(dataset)
    contacts, pages, customers = (read_table(spark, d, name) for name in ("contacts", "contact_pages", "db_customer"))
    fields = ["contactid", *EMAIL_SLOTS, *PHONE_SLOTS]
    both = contacts.select(fields).unionByName(unwrap_records(pages).select(fields))
    before, after = ({(r.node_type, r.node_id): r.cluster_id for r in identity.people(rows, customers).collect()} for rows in (contacts, both))
    expected = Counter((person, after[record]) for record, person in before.items() if person != after[record])
    assert {(r.person_before, r.person_after): r.records for r in identity.person_id_changes(spark, d).collect()} == expected


def test_links_that_stay_are_grouped_once(spark, monkeypatch):
    # Made-up contacts: ten pairs share an e-mail; the record that arrives ties two of the pairs.
    mail, more = EMAIL_SLOTS[:2]
    fields = ["contactid", *EMAIL_SLOTS, *PHONE_SLOTS]
    rows = lambda records: spark.createDataFrame([[r.get(f) for f in fields] for r in records], ", ".join(f"{f} string" for f in fields))
    contacts = rows([{"contactid": f"{side}{i}", mail: f"pair{i}@example.com"} for i in range(10) for side in "ab"])
    arrived = rows([{"contactid": "a0", mail: "pair0@example.com", more: "pair1@example.com"}])
    customers = spark.createDataFrame([], "CustomerID bigint, EmailAddress string, Phone string")
    sizes, find = [], identity.linked_components
    monkeypatch.setattr(identity, "linked_components", lambda edges: sizes.append(edges.where("u != v").count()) or find(edges))
    assert [tuple(r) for r in identity.changed_person_ids(contacts, arrived, customers).collect()] == [("contact:a1", "contact:a0", 2)]
    assert sizes == [10, 1]
