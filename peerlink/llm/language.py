"""The language of a text, by unigram models summed over all its segmentations into pieces."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlink.llm.tokens import slices

# Labelled documents that the piece probabilities are estimated from, at most.
SAMPLE_ROWS = 8000

# Numbers that a step of scoring holds at once, or those of a single text or word if it has more.
WORKING_SET = 1_000_000

# Language of a text that has no letter.
UNKNOWN = "und"


def vocabulary(pieces: str) -> list[str]:
    """The ordinary pieces of a sentencepiece model file, words starting with U+2581."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=pieces)
    return [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]


def smallest_hashes(rows: DataFrame, size: int) -> DataFrame:
    """The ``size`` rows whose ``text`` has the smallest hashes, and those as small as the last of them.

    Only hashes are sorted for it, so that no task receives the texts of all the others.
    """
    value = F.xxhash64("text")
    last = rows.select(value.alias("value")).orderBy("value").limit(size).agg(F.max("value")).first()[0]
    return rows.where(value <= F.lit(last))


def learn_pieces(labelled: DataFrame, pieces: str, sample_rows: int = SAMPLE_ROWS, text: str = "text", lang: str = "lang") -> dict:
    """Piece probabilities per language: ``{"languages": [...], "pieces": {piece: (p, ...)}}``.

    ``pieces`` is the path of a sentencepiece model, whose vocabulary is fixed.
    At most ``sample_rows`` rows are used, those whose text has the smallest
    hashes; rows without a language or a text are left out.  A piece that a
    language never shows keeps a small share, so no text has probability 0.
    """
    with open(pieces, "rb") as source:
        model = labelled.sparkSession.sparkContext.broadcast(source.read())

    def count(batches: Iterator) -> Iterator:
        from collections import Counter

        import pyarrow as pa
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model.value)
        found: Counter = Counter()
        for batch in batches:
            for name, value in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                found.update((name, i) for i in processor.encode(value.lower(), num_threads=1))
        keys = list(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()), pa.array([found[k] for k in keys], pa.int64())],
            ["lang", "piece", "n"],
        )

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sample = smallest_hashes(rows, sample_rows).orderBy(F.xxhash64("text"), "lang").limit(sample_rows).repartition(8)
    counts = sample.mapInArrow(count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in counts})
    names = _piece_names(pieces)
    known = vocabulary(pieces)
    table = {p: [0.5] * len(languages) for p in known}
    for r in counts:
        if names[r["piece"]] in table:
            table[names[r["piece"]]][languages.index(r["lang"])] += r["n"]
    totals = [sum(v[k] for v in table.values()) for k in range(len(languages))]
    return {"languages": languages, "pieces": {p: tuple(x / t for x, t in zip(v, totals)) for p, v in table.items()}}


def _piece_names(pieces: str) -> list[str]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=pieces)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]


# Base of the polynomial hash by which runs of characters are looked up.
_BASE = 0x9E3779B97F4A7C15


def piece_tables(pieces: dict[str, tuple]) -> dict[int, tuple]:
    """Per piece length, the pieces' hashes in order and their probabilities."""
    import numpy as np

    tables = {}
    for size in {len(p) for p in pieces}:
        own = [p for p in pieces if len(p) == size]
        keys = np.array([sum((ord(c) + 1) * _BASE**i for i, c in enumerate(reversed(p))) % 2**64 for p in own], np.uint64)
        order = np.argsort(keys)
        tables[size] = keys[order], np.array([pieces[p] for p in own])[order]
    return tables


def word_likelihoods(words: list[str], tables: dict[int, tuple], languages: int):
    """Log-probability of each word per language, summed over every way to cut it into pieces.

    A forward pass over the characters, for all words of a length at once: the
    probability of the first ``end`` characters is the sum, over each piece that
    ends there, of its probability times that of the characters before it.  A
    character that no piece covers counts as an unseen piece, the same for every language.
    """
    import numpy as np

    out = np.zeros((len(words), languages))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes[sizes > 0]).tolist():
        same = np.flatnonzero(sizes == size)
        step = max(1, WORKING_SET // (size * languages))
        for own in (same[i : i + step] for i in range(0, len(same), step)):
            codes = np.array([words[i] for i in own], f"U{size}").view(np.uint32).reshape(-1, size).T.astype(np.uint64) + np.uint64(1)
            forward = np.ones((size + 1, len(own), languages))
            scale = np.zeros((len(own), 1))
            for end in range(1, size + 1):
                total = forward[end - 1] * 1e-9
                key = np.zeros(len(own), np.uint64)
                for length in range(1, min(end, max(tables)) + 1):
                    key = key + codes[end - length] * np.uint64(pow(_BASE, length - 1, 2**64))
                    if length in tables:
                        keys, chances = tables[length]
                        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                        hit = np.flatnonzero(keys[at] == key)
                        total[hit] += forward[end - length][hit] * chances[at[hit]]
                forward[end] = total
                if end % 16 == 0:  # keep long words within the range of a float
                    top = total.max(axis=1, keepdims=True)
                    scale += np.log(top)
                    low = max(0, end - max(tables))
                    forward[low : end + 1] = np.maximum(forward[low : end + 1] / top, 1e-290)
            out[own] = np.log(forward[size]) + scale
    return out


def sums_between(table, codes, at):
    """For each two neighbours in ``at``, the sum of the rows of ``table`` that ``codes`` names between them."""
    import numpy as np

    out, low = np.zeros((len(at) - 1, table.shape[1])), 0
    while low < len(out):
        high = max(low + 1, int(np.searchsorted(at, at[low] + WORKING_SET // table.shape[1], "right")) - 1)
        total = np.zeros((at[high] - at[low] + 1, table.shape[1]))
        np.cumsum(table[codes[at[low] : at[high]]], axis=0, out=total[1:])
        ends = at[low : high + 1] - at[low]
        out[low:high] = total[ends[1:]] - total[ends[:-1]]
        low = high
    return out


def identify(docs: DataFrame, model: dict, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    Whole texts are scored: a text's log-probability is the sum of its words'.
    ``score`` is the probability of the chosen language if all were equally likely
    before.  Equal probabilities go to the first language by name.  A text that is null or has no letter is
    ``und`` with score 0, as is every text when the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        languages, pieces = shared.value["languages"], shared.value["pieces"]
        tables = piece_tables(pieces)
        for batch in batches:
            for part in slices(batch):
                texts = pc.fill_null(part[1], "").cast(pa.large_string())
                lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                if not languages or not lettered.any():
                    none = [part[0], pa.array([UNKNOWN] * len(part)), pa.array([0.0] * len(part))]
                    yield pa.RecordBatch.from_arrays(none, ["id", "lang_pred", "score"])
                    continue
                lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
                at = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                coded = lists.flatten().dictionary_encode()
                words = coded.dictionary.to_pylist()
                each = word_likelihoods(["▁" + w for w in words], tables, len(languages))
                total = sums_between(each, coded.indices.to_numpy(), at)
                best = total.argmax(axis=1)
                score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                names = np.where(lettered, np.array(languages, object)[best], UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [part[0], pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0))], ["id", "lang_pred", "score"]
                )

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "id long, lang_pred string, score double")


def default_pieces() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(id: str = "doc_id"):
    """Whether a document is kept from learning: CRC-32 of its id as text, modulo 4, is 2."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str, pieces: str | None = None) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_pieces(docs.where(~held_out()), pieces or default_pieces())
    found = identify(docs, model)
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score")
