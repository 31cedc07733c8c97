"""Token ids of a corpus in flat binary files that training jobs map into memory."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlink.storage import Outputs

# Texts in which a space may not start a new piece: white space on both sides of a space, or a special token.
WHOLE = (
    r"[\s\v\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] "
    r"([\s\v\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)|<\|"
)

# The id stored for a document that has none.
NO_ID = -(2**63)


class Encoder:
    """Encodes many texts with one tokenizer, each distinct piece once.

    The tokenizer must start a new token at a single space between words, as
    byte-level and word-end BPE vocabularies do; texts are then cut there, and
    between a letter and a following ``.``, ``,`` or ``!``.  Texts where that
    would change the ids are encoded whole.
    """

    remembered = 600_000

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.lower = '"Lowercase"' in str(definition)
        self.known: dict[str, bytes] = {}
        self.recent: list[str] = []

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        from array import array

        for at in range(0, len(texts), 10_000):
            for found in self.tokenizer.encode_batch_fast(texts[at : at + 10_000], add_special_tokens=False):
                yield array("I", found.ids).tobytes()

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        if self.lower:
            pieces = [p.lower() if p.isascii() else p for p in pieces]
        if len(self.known) > self.remembered:
            self.known = {p: self.known[p] for p in self.recent}
        known, self.recent = self.known, pieces
        cut = {}
        for piece in {p for p in pieces if p not in known}:
            core = piece.rstrip(".,!")
            cut[piece] = (core, piece[len(core) :]) if core[-1:].isalpha() else (piece, "")
        new = [x for x in {x for pair in cut.values() for x in pair} if x not in known]
        known.update(zip(new, self._encode(new)))
        for piece, (core, end) in cut.items():
            if end:
                known[piece] = known[core] + known[end]
        return [known[p] for p in pieces]

    def encode(self, texts, end_id: int | None):
        """Ids of all texts in one uint32 array, each text's followed by ``end_id``, and the number of each."""
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        whole = pc.match_substring_regex(texts, WHOLE)
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        at = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words = lists.flatten()
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        table = self._pieces([" " + w for w in coded.dictionary.to_pylist()])
        codes[at[:-1]] = len(table) + np.arange(len(texts))
        first = words.take(pa.array(at[:-1])).to_pylist()
        table += self._pieces(first)
        odd = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        for i, ids in zip(odd, self._encode(texts.take(pa.array(odd)).to_pylist())):
            table[int(i) - len(texts)] = ids
        sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
        flat = pa.array(np.frombuffer(b"".join(table), np.uint32))
        # Arrow gathers the ids without a 64-bit position for each of them.
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), flat)
        ids = lists.take(pa.array(codes)).flatten().to_numpy()
        counts = np.add.reduceat(sizes[codes], at[:-1])
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
        return ids, counts


def encoder(name: str, definition: str) -> Encoder:
    """This worker's encoder for a tokenizer file.

    It is kept on the tokenizers module, which outlives a task, with the pieces it has learnt.
    """
    import tokenizers

    if getattr(tokenizers, "peerlink_encoder", (None,))[0] != name:
        tokenizers.peerlink_encoder = (name, Encoder(definition))
    return tokenizers.peerlink_encoder[1]


def slices(batch, size: int = 8_000_000) -> Iterator:
    """Parts of a record batch of about ``size`` bytes, one row at least."""
    rows = max(1, int(len(batch) * size / max(batch.nbytes, size)))
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)


def file_system(path: str):
    """The pyarrow file system of a path or URI that tasks can write to, and the path in it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int | None, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of all texts in ascending id order; returns the files in that order.

    Each file is three flat little-endian arrays: ``.tokens`` (unsigned ids, 16
    bits if the vocabulary fits, else 32), ``.offsets`` (64 bits, where each
    document starts, and the end) and ``.ids`` (the documents' 64-bit ids; a null
    id comes first and is the smallest value).  The result has a row per file:
    ``file`` (its path without ending), ``first`` id, ``documents``, ``tokens``.
    ``folder`` must be storage that all executors share.  Names are new for every
    attempt of a task, so what a lost one left behind is never read.
    ``tokenizer`` is the path of a definition for the tokenizers library, read
    once by the caller; ``end_id`` follows every document.  The result must be
    stored before use, since evaluating it writes the files.
    """
    with open(tokenizer, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        coder = encoder(tokenizer, definition.value)
        vocabulary = coder.tokenizer.get_vocab_size(with_added_tokens=True)
        width = np.uint16 if max(vocabulary, (end_id or 0) + 1) <= 65_536 else np.uint32
        files, ids, offsets, total, path = None, [], [np.zeros(1, np.uint64)], 0, ""
        for batch in batches:
            for part in slices(batch):
                if not len(part):
                    continue
                if files is None:
                    system, root = file_system(folder)
                    system.create_dir(root, recursive=True)
                    path = f"{root}/{uuid.uuid4().hex}"
                    files = system.open_output_stream(f"{path}.tokens")
                found, counts = coder.encode(part[1], end_id)
                files.write(found.astype(width).tobytes())
                offsets.append((total + np.cumsum(counts)).astype(np.uint64))
                ids.append(part[0].fill_null(NO_ID).to_numpy())
                total += int(counts.sum())
        if files is not None:
            files.close()
            ids = np.concatenate(ids)
            for end, data in (("offsets", np.concatenate(offsets)), ("ids", ids)):
                with system.open_output_stream(f"{path}.{end}") as file:
                    file.write(data.tobytes())
            name = path.rsplit("/", 1)[1]
            row = [[name], [int(ids[0])], [len(ids)], [total], [np.dtype(width).itemsize]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[0]), *(pa.array(x, pa.int64()) for x in row[1:])], ["file", "first", "documents", "tokens", "width"]
            )

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return (
        rows.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(run, "file string, first long, documents long, tokens long, width long")
        .withColumn("file", F.concat(F.lit(folder.rstrip("/") + "/"), "file"))
    )


def read_token_files(files: DataFrame, max_length: int | None = None) -> DataFrame:
    """The documents of token files: ``id``, ``start``, ``piece``, ``at``, ``length`` and ``ids``.

    ``start`` is the number of ids in all documents before, over all files: the
    files' bases are the prefix sums of their sizes.  ``ids`` holds unsigned
    little-endian 32-bit integers.  With ``max_length``, longer documents come in
    pieces of that length, of which the first may be shorter; ``at`` is a piece's
    place in its document.
    """
    order = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    based = files.withColumn("base", F.coalesce(F.sum("tokens").over(order), F.lit(0)))

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        def content(path: str, kind):
            system, inner = file_system(path)
            if system.type_name == "local":
                return np.memmap(inner, kind, "r") if os.path.getsize(inner) else np.zeros(0, kind)
            with system.open_input_file(inner) as file:
                return np.frombuffer(file.read(), kind)

        for batch in batches:
            for file in batch.to_pylist():
                tokens = content(file["file"] + ".tokens", f"<u{file['width']}")
                offsets, ids = content(file["file"] + ".offsets", "<u8").astype(np.int64), content(file["file"] + ".ids", "<i8")
                for low in range(0, len(ids), 1000):
                    rows = [[] for _ in range(6)]
                    for i in range(low, min(low + 1000, len(ids))):
                        a, b = int(offsets[i]), int(offsets[i + 1])
                        size = max_length or max(b - a, 1)
                        cuts = [a, *range(a + ((b - a - 1) % size + 1), b, size), b] if b > a else [a, b]
                        for k, (x, y) in enumerate(zip(cuts, cuts[1:])):
                            data = tokens[x:y].astype("<u4").tobytes()
                            for column, value in zip(rows, (int(ids[i]), file["base"] + a, k, x - a, y - x, data)):
                                column.append(value)
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(rows, kinds)], ["id", "start", "piece", "at", "length", "ids"]
                    )

    spread = based.repartition(max(1, files.count()), "file")
    found = spread.mapInArrow(run, "id long, start long, piece int, at long, length long, ids binary")
    return found.withColumn("id", F.nullif("id", F.lit(NO_ID)))


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document lies in the corpus's token files, its number of ids and their CRC-32.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names; id 2 ends a document.
    """
    out = Outputs(spark, None, "token-files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = out.save(write_token_files(docs, out.path("tokens"), path, end_id=2), "files")
    return read_token_files(files).select(
        F.col("id").alias("doc_id"), "start", F.col("length").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
