"""Open citation identifiers (OCIs).

``oci = 'oci:' + enc(citing_doi) + '-' + enc(cited_doi)``, where ``enc(d)`` is the
supplier prefix followed by the code of every character of ``d`` after its
first three.  Codes come from a codebook in which no code is a prefix of
another, so distinct tails always give distinct digit strings.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlink.config import OCI_SUPPLIER_PREFIX
from peerlink.functions._util import as_col
from peerlink.functions.dois import doi_tail


def code_map_literal(pairs: Iterable[tuple[str, str]]) -> Column:
    """A constant lookup table from (character, code) pairs, for :func:`encode_doi`.

    The table is an array of 256-entry blocks indexed by code point (block =
    code point div 256), so finding a code costs two array reads instead of a
    search through all keys.  Only blocks that hold a character are filled.  It
    is written as one JSON literal that the optimizer folds into a constant.
    Keys that are not exactly one character can never match and are left out.
    """
    blocks: dict[int, list[str | None]] = {}
    for c, code in pairs:
        if c is None or len(c) != 1:
            continue
        cp = ord(c)
        blocks.setdefault(cp >> 8, [None] * 256)[cp & 255] = code
    outer: list[list[str | None] | None] = [None] * ((max(blocks) + 1) if blocks else 0)
    for hi, block in blocks.items():
        outer[hi] = block
    return F.from_json(F.lit(json.dumps(outer)), "array<array<string>>")


def lookup_code(table: Column, cp: Column) -> Column:
    """The code of code point ``cp`` in a table of :func:`code_map_literal`, or null."""
    block = F.try_element_at(table, F.shiftright(cp, 8) + 1)
    return F.try_element_at(block, cp.bitwiseAND(F.lit(255)) + 1)


def doi_chars(c) -> Column:
    """The characters (code points) of a DOI after its first three, as an array; null stays null."""
    tail = doi_tail(c)
    return F.when(F.length(tail) == 0, F.array().cast("array<string>")).otherwise(F.split(tail, ""))


def encode_doi(c, code_map: Column, prefix: str = OCI_SUPPLIER_PREFIX) -> Column:
    """Digit string of a DOI: the prefix, then the code of each character after the first three.

    ``ascii`` gives each character's code point, which indexes the table.  A
    character missing from ``code_map`` raises instead of giving a shorter,
    colliding code.  Null stays null.
    """
    points = F.transform(doi_chars(c), lambda ch: F.ascii(ch))
    codes = F.transform(
        points,
        lambda cp: F.coalesce(
            lookup_code(code_map, cp),
            F.raise_error(F.concat(F.lit("character missing from the codebook: code point "), cp.cast("string")))
            .cast("string"),
        ),
    )
    return F.concat(F.lit(prefix), F.array_join(codes, ""))


def oci(citing, cited, code_map: Column, prefix: str = OCI_SUPPLIER_PREFIX) -> Column:
    """The OCI of a (citing DOI, cited DOI) pair."""
    return F.concat(
        F.lit("oci:"),
        encode_doi(as_col(citing), code_map, prefix),
        F.lit("-"),
        encode_doi(as_col(cited), code_map, prefix),
    )
