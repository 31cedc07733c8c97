"""Document fingerprints by consistent weighted sampling."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlink.llm.tokens import slices

# Samples per signature; the likeness of two documents is the share that agree.
SAMPLES = 64


def _uniform(keys, samples: int, draw: int):
    """A fixed number in (0, 1) for every key and sample: a 64-bit mix of the key and a counter."""
    import numpy as np

    x = keys[:, None] + (np.arange(samples, dtype=np.uint64) * np.uint64(8) + np.uint64(draw + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (((x ^ (x >> np.uint64(31))) >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-24)


def weighted_samples(keys, weights, samples: int = SAMPLES):
    """The sample value of every weighted term, one column per sample.

    Each term draws, for each sample, r and c from Gamma(2, 1) and b from
    (0, 1), the same in every document.  With t = floor(ln(weight) / r + b) and
    y = exp(r (t - b)), its value is c / (y exp(r)); a document's sample is the
    least value of its terms.  Two documents have the same least value with a
    probability equal to the generalised Jaccard similarity of their weights.
    """
    import numpy as np

    r, c = (-np.log(_uniform(keys, samples, i) * _uniform(keys, samples, i + 1)) for i in (0, 2))
    b = _uniform(keys, samples, 4)
    t = np.floor(np.log(weights.astype(np.float32))[:, None] / r + b)
    return np.log(c) - r * (t - b) - r


def signatures(texts, samples: int = SAMPLES):
    """A row of 16-bit sample marks for each text of a pyarrow string array.

    Terms are lower-cased words, weighted by how often they occur.  Texts
    without words have the mark 0 in every sample.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc
    from xxhash import xxh64_intdigest

    lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.large_string())))
    at = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    coded = lists.flatten().dictionary_encode()
    terms = coded.dictionary.to_pylist()
    hashes = np.fromiter((xxh64_intdigest(t) for t in terms), np.uint64, len(terms))
    row = np.repeat(np.arange(len(texts)), np.diff(at))
    real = np.fromiter(map(bool, terms), bool, len(terms))[coded.indices.to_numpy()] if terms else np.zeros(0, bool)
    pair = row[real] * max(len(terms), 1) + coded.indices.to_numpy()[real]
    pair, count = np.unique(pair, return_counts=True)
    row, term = np.divmod(pair, max(len(terms), 1))
    weighted, which = np.unique(term * (2**32) + count, return_inverse=True)
    out = np.zeros((len(texts), samples), np.uint16)
    if not len(pair):
        return out
    values = np.empty((len(weighted), samples), np.float32)
    for low in range(0, len(weighted), 8192):
        part = weighted[low : low + 8192]
        values[low : low + 8192] = weighted_samples(hashes[part >> 32], part & (2**32 - 1), samples)
    starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    for low in range(0, len(starts), 64):  # a block of documents at a time, to bound memory
        own = starts[low : low + 64]
        end = starts[low + 64] if low + 64 < len(starts) else len(row)
        least = np.minimum.reduceat(values[which[own[0] : end]], own - own[0], axis=0)
        bits = least.view(np.uint32) * np.uint32(0x9E3779B1)
        out[row[own]] = (bits >> np.uint32(16)).astype(np.uint16)
    return out


def likeness(a, b):
    """The share of samples that agree, row by row: an estimate of generalised Jaccard similarity."""
    return (a == b).mean(axis=1)


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``id`` and ``fingerprint`` (hexadecimal, four digits a sample) of every text."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for part in slices(batch):
                marks = signatures(part[1])
                yield pa.RecordBatch.from_arrays([part[0], pa.array([m.tobytes().hex() for m in marks], pa.string())], ["id", "fingerprint"])

    rows = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint string")


def with_next_text(docs: DataFrame, transform, schema: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply ``transform(ids, texts, next_texts)`` to all rows in descending id order.

    It gets parts of the table as pyarrow arrays and returns record batches; the
    row after the last one is the first.  The table is sorted once, in ranges of ids; a task
    finds the row that follows its range in a table that has one text per range,
    read beforehand.  Rows with equal ids are in descending order of text, nulls last.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = sorted(set(rows.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    group = F.size(F.filter(F.array(*[F.lit(int(b)) for b in bounds]), lambda b: b >= F.col("id"))) if bounds else F.lit(0)
    placed = rows.withColumn("range", F.when(F.col("id").isNull(), len(bounds) + 1).otherwise(group).cast("int"))
    heads = {r["range"]: r["head"]["text"] for r in placed.groupBy("range").agg(F.max(F.struct("id", "text")).alias("head")).collect()}
    first = spark.sparkContext.broadcast(heads)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        held = None
        for batch in batches:
            for part in slices(batch):
                if not len(part):
                    continue
                if held is not None:
                    part = pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
                held = part.slice(len(part) - 1)
                if len(part) > 1:
                    yield from transform(part[0].slice(0, len(part) - 1), part[1].slice(0, len(part) - 1), part[1].slice(1))
        if held is not None:
            own, heads = held[2][0].as_py(), first.value
            after = heads[min((k for k in heads if k > own), default=min(heads))]
            yield from transform(held[0], held[1], pa.array([after], held[1].type))

    order = [F.col("range"), F.col("id").desc_nulls_last(), F.col("text").desc()]
    return placed.select("id", "text", "range").repartitionByRange(ranges, "range").sortWithinPartitions(*order).mapInArrow(run, schema)


def _edited(ids, texts, following) -> Iterator:
    """Fingerprints of texts and of their edited versions, and how alike they and the next texts are."""
    from hashlib import sha256

    import numpy as np
    import pyarrow as pa

    now, after = texts.to_pylist(), following.to_pylist()
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(now, after)]
    own, changed = signatures(texts), signatures(pa.array(edited, pa.large_string()))
    follow = np.vstack([own[1:], signatures(following.slice(len(following) - 1))])
    yield pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array([len(t) for t in now], pa.int64()),
            pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array([m.tobytes().hex() for m in own], pa.string()),
            pa.array([m.tobytes().hex() for m in changed], pa.string()),
            pa.array(likeness(own, changed)),
            pa.array(likeness(own, follow)),
        ],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint against those of an edited version and of the next document.

    The edited version ends in the beginning of the next document, in descending
    order of doc_id: its last half is replaced by as many characters from there.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_next_text(
        docs,
        _edited,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
