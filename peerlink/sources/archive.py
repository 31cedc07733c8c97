"""Records packed in dump archive members: ``.json.gz`` shards of registration records.

A member table has one row per archive member (``member, archive, position,
payload``).  A shard holds ``{"items": [record, ...]}`` or a bare
``[record, ...]``.  Gunzip and parsing happen in one pass over Arrow batches of
members, one member at a time, and only the fields that the jobs use leave it.

Parsing is strict JSON: text with anything after its value, single quotes or
``NaN`` is malformed.  Of a repeated key the last value counts.  Keys are matched
exactly, and a value of the wrong type is null on its own: an odd list element
leaves its neighbours, and its record, as they are.
"""

from __future__ import annotations

import gzip
import json
import sys
import zlib
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Executors get the parsing functions with the tasks that use them and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_SUFFIX = ".json.gz"

RECORD_SCHEMA = (
    "doi STRING, url STRING, type STRING, created STRUCT<date_time: STRING>, "
    "relation STRUCT<is_review_of: ARRAY<STRUCT<id: STRING>>>, "
    "author ARRAY<STRUCT<family: STRING, given: STRING, orcid: STRING>>, "
    "issn ARRAY<STRING>, container_title ARRAY<STRING>"
)
RECORD_COLUMNS = ["doi", "url", "type", "created", "relation", "author", "issn", "container_title"]
MEMBER_SCHEMA = "member STRING, archive STRING, position INT, status STRING, records BIGINT"

# Records per Arrow batch that a task hands back.
BATCH_RECORDS = 5000


def _text(value) -> str | None:
    """A JSON string; half of a surrogate pair, which UTF-8 cannot hold, becomes a question mark."""
    if not isinstance(value, str):
        return None
    return value if value.isascii() else value.encode("utf-8", "replace").decode("utf-8")


def _list(value, element) -> list | None:
    return [element(v) for v in value] if isinstance(value, list) else None


def _fields(value, **fields) -> dict | None:
    """A JSON object as a struct: ``name=(key, reader)``."""
    return {name: read(value.get(key)) for name, (key, read) in fields.items()} if isinstance(value, dict) else None


def _record(value: dict) -> dict:
    """The fields of a registration record under the names that the jobs use."""
    return _fields(
        value,
        doi=("DOI", _text),
        url=("URL", _text),
        type=("type", _text),
        created=("created", lambda v: _fields(v, date_time=("date-time", _text))),
        relation=(
            "relation",
            lambda v: _fields(v, is_review_of=("is-review-of", lambda w: _list(w, lambda r: _fields(r, id=("id", _text))))),
        ),
        author=(
            "author",
            lambda v: _list(v, lambda a: _fields(a, family=("family", _text), given=("given", _text), orcid=("ORCID", _text))),
        ),
        issn=("ISSN", lambda v: _list(v, _text)),
        container_title=("container-title", lambda v: _list(v, _text)),
    )


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def read_shard(payload: bytes | None) -> tuple[str, list]:
    """The status of a shard (see :func:`member_inventory`) and its elements."""
    try:
        text = gzip.decompress(payload).decode("utf-8")
    except (OSError, EOFError, zlib.error, UnicodeDecodeError, TypeError):
        return "bad_gzip", []
    try:
        data = json.loads(text, parse_int=float, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return "malformed", []
    items = data.get("items") if isinstance(data, dict) else data
    return ("records", items) if isinstance(items, list) else ("other_shape", [])


def is_shard(member: Column) -> Column:
    return member.endswith(SHARD_SUFFIX)


def first_members(members: DataFrame, max_members: int | None) -> DataFrame:
    """The first ``max_members`` shard members in archive, then position order; all when 0 or None.

    Only the names are ranked (a distributed top-k), then the chosen members are
    kept with a semi-join, so no payload passes through one task.
    """
    shards = members.filter(is_shard(F.col("member")))
    if not max_members:
        return shards
    chosen = shards.select("member", "archive", "position").orderBy("archive", "position", "member").limit(max_members)
    return shards.join(chosen.select("member"), "member", "left_semi")


def read_members(members: DataFrame, with_records: bool = True, strict: bool = False) -> DataFrame:
    """Every member's inventory row and, ``with_records``, a row per record, from one pass over the payloads.

    Inventory rows have a null ``item``; record rows have the 0-based ``item`` and
    the record's fields, and null ``status`` and ``records``.  With ``strict`` a
    shard that does not gunzip to UTF-8 text raises.
    """
    schema = f"{MEMBER_SCHEMA}, item INT, {RECORD_SCHEMA}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for member, archive, position, payload in zip(*(batch[c] for c in ("member", "archive", "position", "payload"))):
                own = {"member": member.as_py(), "archive": archive.as_py(), "position": position.as_py()}
                shard = own["member"] is not None and own["member"].endswith(SHARD_SUFFIX)
                status, items = read_shard(payload.as_py()) if shard else ("ignored", [])
                if strict and status == "bad_gzip":
                    raise ValueError(f"member is not gzip'd UTF-8 text: {own['member']}")
                objects = [i for i, element in enumerate(items) if isinstance(element, dict)]
                yield pa.RecordBatch.from_pylist([own | {"status": status, "records": len(objects)}], arrow)
                for at in range(0, len(objects) if with_records else 0, BATCH_RECORDS):
                    rows = [own | {"item": i} | _record(items[i]) for i in objects[at : at + BATCH_RECORDS]]
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    return members.select("member", "archive", "position", "payload").mapInArrow(run, schema)


def records_of(read: DataFrame) -> DataFrame:
    """The record rows of :func:`read_members`."""
    return read.filter("item is not null").select("member", "item", *RECORD_COLUMNS)


def parse_records(members: DataFrame, max_members: int | None = None, strict: bool = True) -> DataFrame:
    """One row per object element of every shard member, with ``member`` and ``item`` (0-based).

    Members whose name does not end in ``.json.gz`` are not read.  With ``strict``
    a member that does not gunzip to UTF-8 text raises; otherwise it adds nothing,
    like malformed JSON or a shard of another shape.  Repeated records stay.
    """
    return records_of(read_members(first_members(members, max_members), strict=strict))


def inventory_of(read: DataFrame) -> DataFrame:
    """The inventory rows of :func:`read_members`."""
    return read.filter("item is null").select("member", "archive", "position", "status", "records")


def member_inventory(members: DataFrame) -> DataFrame:
    """One row per member: its status and the records it yields.

    status is ``ignored`` (not a ``.json.gz`` name), ``bad_gzip`` (not gzip'd
    UTF-8 text), ``malformed`` (not JSON), ``records`` (an object with an
    ``items`` array, or a bare array) or ``other_shape``.  records counts the
    object elements, as :func:`parse_records` emits them.
    """
    return inventory_of(read_members(members, with_records=False))
