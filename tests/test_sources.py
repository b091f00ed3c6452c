import json
import os

import pytest
from pyspark.sql import functions as F

from contactflow.operators.pages import quarantined_pages, unwrap_records
from contactflow.schemas import LANDED_CONTACT_SCHEMA
from contactflow.sources import rest
from contactflow.sources.files import append_json_lines, read_contact_json, read_csv, write_csv


def test_rest_source_fetches_pages_in_parallel(spark, scratch_dir):
    # recorded responses made up for the test: two good pages, one empty, one throttled
    folder = os.path.join(scratch_dir, "responses")
    os.makedirs(folder)
    rec = {"contactid": "c1", "donotphone": False, "emailaddress1": "a@x", "versionnumber": 7, "modifiedon": "2025-01-01T00:00:00Z"}
    bodies = {
        "1.json": {"value": [rec, dict(rec, contactid="c2")]},
        "2.json": {"value": []},
        "3.429.json": {"error": {"code": "429"}},
        "4.json": {"value": [dict(rec, contactid="c3")]},
    }
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "w") as fh:
            json.dump(body, fh)
    rest.register(spark)
    pages = (
        spark.read.format("contact_api")
        .option("paths", json.dumps([f"/contacts?page={i}" for i in range(1, 5)]))
        .option("transport", "files")
        .option("folder", folder)
        .option("pages_per_partition", 2)
        .load()
    )
    assert pages.rdd.getNumPartitions() == 2
    assert sorted(r.contactid for r in unwrap_records(pages).collect()) == ["c1", "c2", "c3"]
    assert [(r.page_no, r.reason) for r in quarantined_pages(pages).collect()] == [(3, "http_status")]


def test_json_lines_append_keeps_both_batches(spark, scratch_dir):
    path = os.path.join(scratch_dir, "landing")
    df = spark.createDataFrame([("c1", False)], "contactid string, donotphone boolean")
    append_json_lines(df, path)
    append_json_lines(df, path)
    back = read_contact_json(spark, path, LANDED_CONTACT_SCHEMA, multi_line=False)
    assert back.count() == 2
    assert back.columns == [f.name for f in LANDED_CONTACT_SCHEMA.fields]


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # made-up values with separators, quotes, a line break and leading zeros
    values = ["a,b", 'say "hi"', "00123", "Null", "two\nlines", "  padded  ", "", None, "Ünïcode ß"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v string")
    path = os.path.join(scratch_dir, "csv")
    write_csv(df, path)
    write_csv(df, path)
    back = {int(r.id): r.v for r in read_csv(spark, path).collect()}
    expected = {i: (v.strip() or None) if v is not None else None for i, v in enumerate(values)}
    assert back == expected


def test_rest_source_raises_when_a_page_cannot_be_fetched(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "responses")
    os.makedirs(folder)
    with open(os.path.join(folder, "1.json"), "w") as fh:
        json.dump({"value": []}, fh)
    rest.register(spark)
    pages = (
        spark.read.format("contact_api")
        .option("paths", json.dumps(["/contacts?page=1", "/contacts?page=2"]))
        .option("transport", "files")
        .option("folder", folder)
        .load()
    )
    with pytest.raises(Exception):
        pages.collect()


def test_json_arrays_missing_and_extra_members(spark, scratch_dir):
    # made-up records: no telephone fields at all, one member outside the schema
    folder = os.path.join(scratch_dir, "arrays")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write('[\n{"contactid": "c1", "donotphone": false, "extra": 1, "emailaddress1": " a@x\\nb "},\n{"contactid": "c2"}\n]\n')
    with open(os.path.join(folder, "b.json"), "w") as fh:
        fh.write("[]\n")
    rows = read_contact_json(spark, folder).orderBy("contactid").collect()
    assert [r.contactid for r in rows] == ["c1", "c2"]
    assert rows[0].emailaddress1 == " a@x\nb "
    assert rows[0].telephone1 is None and rows[1].donotphone is None
    assert "extra" not in rows[0].asDict()


def test_json_lines_keep_microseconds(spark, scratch_dir):
    import datetime as dt

    from contactflow.sources.files import write_json_lines

    ts = dt.datetime(2025, 3, 4, 5, 6, 7, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("c1", 7, ts)], "contactid string, versionnumber bigint, modifiedon timestamp")
    path = os.path.join(scratch_dir, "landed")
    write_json_lines(df, path)
    back = read_contact_json(spark, path, LANDED_CONTACT_SCHEMA, multi_line=False).first()
    assert back.modifiedon.astimezone(dt.timezone.utc) == ts


def test_run_folders_keep_opaque_ids_apart(spark, scratch_dir):
    from contactflow.sources.files import read_csv, run_folder, write_csv

    ids = ["2025-01-01T00:00:00", "a*", "ab", "x/y", "%2A"]
    for i, run_id in enumerate(ids):
        write_csv(spark.createDataFrame([(f"{i}\r1", "x")], "a string, b string"), run_folder(scratch_dir, run_id, "t"))
    for i, run_id in enumerate(ids):
        back = read_csv(spark, run_folder(scratch_dir, run_id, "t"), staged=False)
        assert [tuple(r) for r in back.collect()] == [(f"{i}\r1", "x")]


def test_only_one_json_object_is_a_good_body(spark):
    from contactflow.operators.pages import parse_pages

    # made-up response bodies
    bodies = {'{"value":[]}': None, ' {"value":[]}\n': None, '{"value":[]}{"value":[]}': "malformed_json", '{"value":[]} junk }': "malformed_json",
              '{"value":[]}]': "malformed_json", '{"value":[]},{"value":[]}': "malformed_json", '[1]': "malformed_json", '{"a":1}': "missing_value"}
    pages = spark.createDataFrame([(b, 200) for b in bodies], "body string, status_code int")
    assert {r.body: r.reason for r in parse_pages(pages).collect()} == bodies


def test_versions_count_once_complete_and_may_be_empty(spark, scratch_dir):
    from contactflow.sources.versioned import latest_version, read_version, write_version

    root = f"{scratch_dir}/table"
    assert latest_version(spark, root) is None
    write_version(spark.range(3), root, 1)
    write_version(spark.range(0), root, 1)
    assert latest_version(spark, root) == 1 and read_version(spark, root, 1).count() == 0
    # a job that stopped half-way: rows without the mark of a complete version
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/version=2")
    assert latest_version(spark, root) == 1


def test_failed_pages_are_requested_again(spark, scratch_dir, capfd):
    # recorded responses made up for the test: throttled twice, then good; cut off for good; good at once
    answers = {
        "1.1.429.json": "slow down", "1.2.503.json": "", "1.3.json": '{"value": []}', "1.4.json": "never requested",
        "2.1.json": '{"value": [', "2.2.401.json": "no", "3.json": '{"value": [{"contactid": "c"}]}',
    }
    for name, body in answers.items():
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write(body)
    rest.register(spark)
    reader = spark.read.format("contact_api").options(paths=json.dumps(["/a", "/b", "/c"]), transport="files", folder=scratch_dir)
    pages = reader.options(client_secret="hidden-secret", client_id="reader").load()
    got = {r.request_path: (r.attempts, r.status_code, r.is_good) for r in pages.collect()}
    assert got == {"/a": (3, 200, True), "/b": (2, 401, False), "/c": (1, 200, True)}
    pages.explain("extended")
    assert "hidden-secret" not in "".join(capfd.readouterr())


def test_client_waits_for_answers_and_renews_its_token():
    # a made-up server: no answer, a refused token, then a good page
    sent = []

    def send(request, timeout):
        sent.append((request.full_url, request.get_header("Authorization")))
        if request.full_url == "http://login/token":
            assert request.data == b"grant_type=client_credentials&client_id=a&client_secret=b&resource=r"
            return 200, json.dumps({"access_token": f"t{len(sent)}"})
        if len(sent) == 2:
            raise ConnectionResetError
        return (401, "") if len(sent) == 3 else (200, '{"value": []}')

    options = {"token_url": "http://login/token", "client_id": "a", "client_secret": "b", "resource": "r", "wait": "0", "base_url": "http://api"}
    assert rest.first_good(rest.ApiClient(options, send).responses("/x")) == (2, 200, '{"value": []}', True)
    assert [url for url, _ in sent] == [options["token_url"], "http://api/x", "http://api/x", options["token_url"], "http://api/x"]
    assert sent[-1][1] == "Bearer t4"
