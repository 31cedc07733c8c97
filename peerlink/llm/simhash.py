"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlink.llm.components import connected_components
from peerlink.storage import Outputs

# Segments of two bits each; their bit counts are the coordinates fingerprints are compared by.
SEGMENTS = 32

# Cells with more fingerprints than this are compared block by block in several tasks.
CELL_BLOCK = 2000


def simhash(text: bytes, words: int) -> int:
    """64-bit SimHash of UTF-8 text over shingles of ``words`` words, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space.  A bit is
    set when more than half of the shingles' XXH64 hashes (seed 42) have it; a
    text of fewer words is one shingle, a text without words gives 0.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    first = [0, *(ends[:-1] + 1).tolist()]
    last = ends[words - 1 :].tolist() or [len(joined)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), 65_536):
        part = last[at : at + 65_536]
        hashes = np.fromiter((xxh64_intdigest(joined[i:j], 42) for i, j in zip(first[at:], part)), np.uint64, len(part))
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``id`` and ``fingerprint`` (the 64 bits as a signed long), one row per row of ``docs``."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            bits = np.fromiter((simhash(t.as_buffer().to_pybytes(), words) for t in batch[1]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(bits.view(np.int64))], ["id", "fingerprint"])

    return docs.select(
        F.col(id).cast("long").alias("id"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("data")
    ).mapInArrow(run, "id long, fingerprint long")


def segment_counts(bits: Column) -> Column:
    """How many bits each two-bit segment has set, packed two bits a count."""
    odd = F.lit(0x5555555555555555)
    low, high = bits.bitwiseAND(odd), F.shiftrightunsigned(bits, 1).bitwiseAND(odd)
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_cells(bits: Column, distance: int) -> Column:
    """The grid cells of a fingerprint, as (band pair, counts in those bands).

    The Manhattan distance between two fingerprints' segment counts never
    exceeds their Hamming distance, so ``distance`` differing bits change the
    counts of at most ``distance`` of ``distance + 2`` bands of segments, and two
    such fingerprints share the cell of at least one pair of bands.
    """
    edges = [2 * (SEGMENTS * i // (distance + 2)) for i in range(distance + 3)]
    bands = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [(x | y) - (1 << 64) * ((x | y) >> 63) for x, y in combinations(bands, 2)]
    counts = segment_counts(bits)
    return F.array(*[F.struct(F.lit(k).alias("pair"), counts.bitwiseAND(F.lit(m)).alias("counts")) for k, m in enumerate(signed)])


def _forest(bits, distance: int) -> tuple[list, list]:
    """Index pairs that connect all of ``bits`` that a chain of near fingerprints joins."""
    import numpy as np

    a, b, left = [], [], np.arange(len(bits))
    while left.size > 1:
        todo, left = [left[0]], left[1:]
        while todo and left.size:
            i = todo.pop()
            near = np.bitwise_count(bits[left] ^ bits[i]) <= distance
            if near.any():
                found = left[near].tolist()
                todo += found
                a += [i] * len(found)
                b += found
                left = left[~near]
    return a, b


def _links(distance: int) -> Callable[[Iterator], Iterator]:
    """Links within each run of equal ``cell`` of batches sorted by cell: a spanning forest, never all pairs."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        def linked(cell, node, bits):
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            sizes = np.diff(np.r_[starts, len(cell)])
            a, b = [], []
            small = np.repeat(sizes <= 8, sizes)
            for step in range(1, 8):
                same = np.flatnonzero((cell[step:] == cell[:-step]) & small[step:])
                near = same[np.bitwise_count(bits[same] ^ bits[same + step]) <= distance]
                a.append(near)
                b.append(near + step)
            for i in np.flatnonzero(sizes > 8):
                x, y = _forest(bits[starts[i] : starts[i] + sizes[i]], distance)
                a.append(np.array(x, np.int64) + starts[i])
                b.append(np.array(y, np.int64) + starts[i])
            a, b = np.concatenate(a), np.concatenate(b)
            return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

        rest = None
        for batch in batches:
            now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            now[2] = now[2].view(np.uint64)
            rest = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            ends = np.flatnonzero(rest[0][1:] != rest[0][:-1])
            if len(ends):  # the last cell may go on in the next batch
                cut = ends[-1] + 1
                yield linked(*(x[:cut] for x in rest))
                rest = [x[cut:] for x in rest]
        if rest is not None and len(rest[0]):
            yield linked(*rest)

    return run


def near_fingerprint_links(points: DataFrame, distance: int, out: Outputs) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of ``points`` (node, fingerprint; each fingerprint once).

    The links connect exactly the nodes that chains of fingerprints within
    ``distance`` bits connect.  Cells of many fingerprints are cut into blocks
    and every two blocks are compared in a task of their own.
    """
    cells = out.save(
        points.select("node", "fingerprint", F.explode(grid_cells(F.col("fingerprint"), distance)).alias("c")).select(
            "node", "fingerprint", F.xxhash64("c.pair", "c.counts").alias("cell")
        ),
        "cells",
    )
    large = cells.groupBy("cell").count().where(F.col("count") > CELL_BLOCK)
    blocks = F.ceil(F.col("count") / CELL_BLOCK).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(blocks - 1, F.lit(0))))
    dealt = (
        cells.join(large, "cell", "left")
        .select("cell", "node", "fingerprint", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
        .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "node", "fingerprint")
    )
    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links(distance), "a long, b long")


def simhash_classes(
    docs: DataFrame, out: Outputs, words: int = 3, distance: int = 3, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Columns ``id``, ``fingerprint`` (signed long) and ``component``, one row per row of ``docs``.

    Two documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component`` is the smallest id that chains of links
    reach, the document itself included.  Equal fingerprints are compared once,
    however many documents have them.  Documents without words have fingerprint
    0 and are linked like any others.  A row with a null id takes the component
    of the rows with its fingerprint, null if they all lack an id.
    """
    marks = out.save(fingerprints(docs, words, id, text), "fingerprints")
    points = out.save(marks.groupBy("fingerprint").agg(F.min("id").alias("node")), "points")
    links = near_fingerprint_links(points.where("node is not null"), distance, out)
    found = connected_components(links, out)
    classes = points.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    return marks.join(classes, "fingerprint", "left").select("id", "fingerprint", "component")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate class of every document, three-word shingles, three bits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = simhash_classes(docs, Outputs(spark, None, "near-duplicate-documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
