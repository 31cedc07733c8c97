"""Archive members: records and member statuses against a plain Python reading of the same bytes."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.errors import PySparkException

from peerlink.sources.archive import member_inventory, parse_records
from peerlink.sources.tables import ARCHIVE_SCHEMA, read_archive_members

KEYS = {"DOI": "doi", "URL": "url", "type": "type"}


def python_records(members):
    """(member, item, doi, url, type) of every object element of every shard, read with gzip and json."""
    out = []
    for m in members:
        if not m["member"].endswith(".json.gz"):
            continue
        try:
            data = json.loads(gzip.decompress(m["payload"]).decode("utf-8"))
        except ValueError:
            continue
        items = data.get("items") if isinstance(data, dict) else data if isinstance(data, list) else None
        if not isinstance(items, list):
            continue
        for i, e in enumerate(items):
            if isinstance(e, dict):
                out.append((m["member"], i) + tuple(e.get(k) if isinstance(e.get(k), str) else None for k in KEYS))
    return sorted(out, key=repr)


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
def test_records_match_python_reading(spark, data_root, table_set):
    members = read_archive_members(spark, os.path.join(data_root, table_set))
    want = python_records(members.collect())
    got = sorted((tuple(r) for r in parse_records(members).select("member", "item", *KEYS.values()).collect()), key=repr)
    assert got == want
    inventory = member_inventory(members)
    assert inventory.count() == members.count()
    assert inventory.agg({"records": "sum"}).first()[0] == len(want)


def make_members(spark, payloads):
    rows = [(name, "a.zip", i, data) for i, (name, data) in enumerate(payloads)]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def gz(text: str) -> bytes:
    return gzip.compress(text.encode("utf-8"))


def test_statuses_and_odd_elements(spark):
    # Made-up shards of every kind the reader must tell apart.
    members = make_members(spark, [
        ("0.json.gz", gz('{"items": [{"DOI": "10.1/x", "ISSN": "not-a-list"}, 7, {"doi": "lower"}]}')),
        ("1.json.gz", gz('[{"DOI": "10.1/y", "URL": "u\\u00e9"}]')),
        ("2.json.gz", gz('{"items": [{"DOI": "10.1/tr')),
        ("3.json.gz", gz('{"foo": 1}')),
        ("4.json.gz", gz('{"items": []}')),
        ("5.json", b'[{"DOI": "10.1/plain"}]'),
        ("notes.txt", b"a note"),
    ])
    statuses = {r["member"]: (r["status"], r["records"]) for r in member_inventory(members).collect()}
    assert statuses == {
        "0.json.gz": ("records", 2), "1.json.gz": ("records", 1), "2.json.gz": ("malformed", 0),
        "3.json.gz": ("other_shape", 0), "4.json.gz": ("records", 0), "5.json": ("ignored", 0),
        "notes.txt": ("ignored", 0),
    }
    rows = sorted((r["member"], r["item"], r["doi"], r["url"], r["issn"]) for r in parse_records(members).collect())
    assert rows == [("0.json.gz", 0, "10.1/x", None, None), ("0.json.gz", 2, None, None, None),
                    ("1.json.gz", 0, "10.1/y", "ué", None)]


def test_bad_gzip_raises_and_is_reported(spark):
    members = make_members(spark, [("0.json.gz", b"\x1f\x8b\x08\x00broken"), ("1.json.gz", gzip.compress(b"\xff\xfe"))])
    statuses = {r["member"]: r["status"] for r in member_inventory(members).collect()}
    assert statuses == {"0.json.gz": "bad_gzip", "1.json.gz": "bad_gzip"}
    with pytest.raises(PySparkException):
        parse_records(members).collect()
    assert parse_records(members, strict=False).count() == 0


def test_max_members_keeps_the_first_in_archive_order(spark):
    members = make_members(spark, [
        ("b.json.gz", gz('[{"DOI": "1"}]')), ("note.txt", b"x"), ("a.json.gz", gz('[{"DOI": "2"}, {"DOI": "3"}]')),
    ])
    assert sorted(r["doi"] for r in parse_records(members, max_members=1).collect()) == ["1"]
    assert parse_records(members, max_members=0).count() == 3


# Made-up shards that a lenient reader takes for something else; the right answers come from Python's json.
ODD_SHARDS = {
    "newline-first": '\n [{"DOI": "1"}]',
    "text-after": '[{"DOI": "1"}] x',
    "second-value": '[{"DOI": "1"}], [{"DOI": "2"}]',
    "single-quotes": "[{'DOI': '1'}]",
    "string-with-brace": '["{\\"DOI\\": \\"1\\"}", {"DOI": "2"}]',
    "numbers-for-text": '[{"DOI": 5, "URL": true, "type": "report"}]',
    "repeated-key": '[{"DOI": "1", "DOI": "2"}]',
    "items-null": '{"items": null}',
    "plain-string": '"items"',
    "long-number": '[{"n": ' + "9" * 5000 + ', "DOI": "1"}]',
    "empty": "",
}


def test_odd_shards_are_read_as_json(spark):
    members = make_members(spark, [(f"{name}.json.gz", gz(text)) for name, text in ODD_SHARDS.items()])
    got = {(r["member"].removesuffix(".json.gz"), r["item"], r["doi"], r["url"], r["type"]) for r in parse_records(members).collect()}
    assert got == {
        ("newline-first", 0, "1", None, None), ("string-with-brace", 1, "2", None, None), ("numbers-for-text", 0, None, None, "report"),
        ("repeated-key", 0, "2", None, None), ("long-number", 0, "1", None, None),
    }
    statuses = {r["member"].removesuffix(".json.gz"): r["status"] for r in member_inventory(members).collect()}
    assert {n for n, s in statuses.items() if s == "malformed"} == {"text-after", "second-value", "single-quotes", "empty"}
    assert {n for n, s in statuses.items() if s == "other_shape"} == {"items-null", "plain-string"}


def test_an_odd_list_element_leaves_the_others(spark):
    record = {
        "DOI": "1", "relation": {"is-review-of": [{"id": "2"}, "3", {"id": 4}]}, "author": ["A", {"family": "B", "given": 1}], "ISSN": ["5", 6],
        "created": "2020", "container-title": "T",
    }
    row = parse_records(make_members(spark, [("0.json.gz", gz(json.dumps([record])))])).first().asDict(recursive=True)
    assert row["relation"] == {"is_review_of": [{"id": "2"}, None, {"id": None}]}
    assert row["author"] == [None, {"family": "B", "given": None, "orcid": None}]
    assert (row["issn"], row["created"], row["container_title"]) == (["5", None], None, None)
