"""Sources and sinks read back what was written: ZIP archives, CSV stage tables."""

from __future__ import annotations

import os
import random
import zipfile

from pyspark.sql import functions as F

from peerlink.operators.catalog import catalog_dois
from peerlink.sources.archive import parse_records
from peerlink.sources.csv import read_codebook_csv, read_csv_dir, read_stage_table, union_chunks, write_table
from peerlink.sources.tables import read_archive_members, read_catalog_rows
from peerlink.sources.zipped import read_archive, read_catalog


def test_zip_archive_gives_the_same_members_and_records(spark, small, scratch_dir):
    members = read_archive_members(spark, small)
    rows = members.orderBy("archive", "position").collect()
    path = os.path.join(scratch_dir, "dump-chunk-000.zip")
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as archive:
        for r in rows:
            archive.writestr(r["member"], bytes(r["payload"]))
    read = read_archive(spark, [path], suffix=None, target_bytes=20_000)
    assert read.rdd.getNumPartitions() > 1
    got = sorted((r["member"], r["position"], bytes(r["payload"])) for r in read.collect())
    assert got == sorted((r["member"], i, bytes(r["payload"])) for i, r in enumerate(rows))
    shards = read_archive(spark, [path])
    a = parse_records(shards)
    b = parse_records(members)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    first = read_archive(spark, [path], max_members=1).collect()
    assert [r["member"] for r in first] == [next(r["member"] for r in rows if r["member"].endswith(".json.gz"))]


def test_zipped_catalogue_csv(spark, small, scratch_dir):
    ids = [r["id"] for r in read_catalog_rows(spark, small).select("id").collect()]
    path = os.path.join(scratch_dir, "catalog.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for part in range(3):
            lines = ['id,title,note\n'] + [
                # A made-up title with a quoted comma and newline, as exports hold.
                f'"{i}","Title, with\n""quotes""",x\n' for i in ids[part::3]
            ]
            archive.writestr(f"part-{part}.csv", "".join(lines))
        archive.writestr("readme.txt", "not a table")
    got = sorted(r["doi"] for r in read_catalog(spark, [path]).collect())
    want = sorted(r["doi"] for r in catalog_dois(read_catalog_rows(spark, small)).collect())
    assert got == want


def test_zipped_catalogue_with_long_fields_and_another_column_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "catalog.zip")
    with zipfile.ZipFile(path, "w") as archive:
        # Made-up rows; the author list is far longer than CSV readers take by default.
        archive.writestr("a.csv", "author,id\n" + f'"{"Doe, J.; " * 120_000}","doi:10.1/a omid:br/1"\n' + "x,\nx\n")
        archive.writestr("b.csv", "\ufeffid,author\r\n" + 'doi:10.1/b,"two\r\nlines"\r\n')
        archive.writestr("empty.csv", "")
    assert sorted(r["doi"] for r in read_catalog(spark, ["file://" + path]).collect()) == ["10.1/a", "10.1/b"]


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up venue titles with commas, quotes, newlines and edge spaces.
    rows = [("a, b", ' "q" ', "line\nbreak"), ("", None, "  lead"), ("Total", "NA", "None"), ("\r", "a\\", '\\"\r\n\t')]
    df = spark.createDataFrame(rows, "x STRING, y STRING, z STRING")
    path = os.path.join(scratch_dir, "table")
    write_table(df.coalesce(2), path)
    back = read_stage_table(spark, path, ["x", "y", "z"])
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    assert read_csv_dir(spark, path, "x STRING, y STRING, z STRING").count() == 4
    assert read_stage_table(spark, path, ["x", "y", "z"], keep=["z"]).columns == ["z"]


def test_csv_round_trip_of_any_text(spark, scratch_dir):
    pick, pieces = random.Random(4), [*'a",;#\\\n\r \té\x0b\x85', "\r\n", "\u2028", "NA", '""']
    rows = [(str(i), *("".join(pick.choices(pieces, k=pick.randint(0, 5))) for _ in range(2))) for i in range(2000)]
    path = os.path.join(scratch_dir, "any")
    write_table(spark.createDataFrame(rows, "i STRING, x STRING, y STRING").repartition(3), path)
    assert sorted(map(tuple, read_stage_table(spark, path, ["i", "x", "y"]).collect())) == sorted(rows)


def test_codebook_csv_keeps_quote_backslash_and_newline_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lookup.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('c,code\n0,00\n"""",01\n\\,02\n"\n",03\n,04\n')
    got = [tuple(r) for r in read_codebook_csv(spark, path).collect()]
    assert got == [("0", "00"), ('"', "01"), ("\\", "02"), ("\n", "03"), (None, "04")]


def test_union_chunks(spark):
    a = spark.createDataFrame([("x", 1)], "oci STRING, n INT")
    b = spark.createDataFrame([("y",), ("x",)], "oci STRING")
    out = union_chunks([a, b])
    assert sorted(out.select("oci", F.coalesce("n", F.lit(0))).collect()) == [("x", 0), ("x", 1), ("y", 0)]
