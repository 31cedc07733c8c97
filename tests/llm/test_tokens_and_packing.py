"""Token files and packed sequences give back what the tokenizer gives for each text."""

from __future__ import annotations

import os
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from peerlink.llm.packing import best_fit_plan, pack, pack_documents
from peerlink.llm.tokens import Encoder, read_token_files, write_token_files

from .conftest import ODD, invented_text

TEXTS = [
    *ODD,
    (10, "  two  spaces   and three \n \n lines \t end  "),
    (11, "Ends, with. Marks! and <|endoftext|> in text"),
    (12, invented_text(1, 6000)),
    (13, "naïve ÉTÉ 日本語   x   y"),
]


def direct(path: str, text: str | None, end: int) -> np.ndarray:
    from tokenizers import Tokenizer

    return np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end], "<u4")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(make_docs, out, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    files = out.save(write_token_files(make_docs(TEXTS), out.path("tokens"), path, end_id=2), "files")
    found = sorted(read_token_files(files).collect(), key=lambda r: r["start"])
    ordered = sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r["id"] for r in found] == [i for i, _ in ordered]
    start = 0
    for row, (_, text) in zip(found, ordered):
        ids = direct(path, text, 2)
        assert (row["start"], row["length"]) == (start, len(ids))
        assert row["ids"] == ids.tobytes()
        start += len(ids)


def test_encoding_takes_little_more_memory_than_the_ids():
    # A made-up word of many tokens, again and again.
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        coder = Encoder(source.read())
    texts = pa.array([" ".join(["x7q1z9k3w5" * 4] * 50_000)])
    tracemalloc.start()
    ids, _ = coder.encode(texts, end_id=0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ids) > 1_000_000 and peak < 2 * ids.nbytes


def test_packed_pieces_are_whole_and_gapless(make_docs, out):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [r for r in TEXTS if r[0] != 5] + [(100 + i, invented_text(i, 3 + i % 90)) for i in range(150)]
    found = pack_documents(make_docs(rows), out, path, end_id=0, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    total = 0
    for i, text in rows:
        ids, at = direct(path, text, 0), 0
        for r in sorted(pieces[i], key=lambda r: r["piece"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            assert r["piece"] == 0 or r["length"] == 256
            at += r["length"]
        assert at == len(ids)
        total += at
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.03 * total / 256 + 1


def test_plan_gives_every_piece_one_slot():
    plan = best_fit_plan({2048: 3, 1500: 2, 700: 5, 548: 1, 1: 4000}, 2048)
    filled = defaultdict(int)
    for length, _, count, first, offset in plan:
        for i in range(first, first + count):
            assert filled[i] == offset
            filled[i] += length
    assert sum(filled.values()) == 3 * 2048 + 2 * 1500 + 5 * 700 + 548 + 4000
    assert max(filled.values()) <= 2048 and len(filled) <= 9


def test_empty_tables(make_docs, out):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert pack_documents(make_docs([]), out, path, 0, 64).count() == 0


def test_pack_leaves_unknown_lengths_unplaced(spark, out):
    found = pack(spark.createDataFrame([(1, None), (2, 0), (3, 5)], "x int, length long"), 8, out).collect()
    assert {r["x"]: (r["sequence_id"], r["offset"]) for r in found} == {1: (None, None), 2: (None, None), 3: (0, 0)}
