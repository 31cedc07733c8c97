"""Documents packed into training sequences of a fixed length, with little left empty."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlink.llm.tokens import read_token_files, write_token_files
from peerlink.storage import Outputs


def best_fit_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing over counts: slots as (length, first rank, count, first sequence, offset).

    ``histogram`` gives the number of pieces per length, none longer than
    ``capacity``.  Sequences with equal space left form groups and are filled
    together, so the work and the plan grow with the number of lengths, not of
    pieces.  The piece of rank ``first rank + i`` goes to ``first sequence + i``.
    """
    slots, groups, sequences = [], {}, 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = min((r for r in groups if r >= length), default=None)
            if room is None:
                fit = capacity // length
                count = max(1, left // fit)
                groups[capacity] = [(sequences, count)]
                sequences += count
                room = capacity
            first, count = groups[room].pop()
            if not groups[room]:
                del groups[room]
            used = min(count, left)
            slots.append((length, rank, used, first, capacity - room))
            if used < count:
                groups.setdefault(room, []).append((first + used, count - used))
            if room > length:
                groups.setdefault(room - length, []).append((first, used))
            rank, left = rank + used, left - used
    return slots


def pack(pieces: DataFrame, capacity: int, out: Outputs, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most ``capacity``.

    Only the histogram of lengths reaches the driver (a row per length, so at
    most ``capacity``).  Pieces take the planned slots of their length by rank;
    the rank is a piece's place among those of its length in its task, plus how
    many of them earlier tasks have.  Pieces with a null length or of length 0
    get nulls; a longer one than ``capacity`` is an error, since cutting it would change it.
    Columns named ``task``, ``rank``, ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("task", "rank", "sequence_id", "offset")
    names = pieces.columns
    at = names.index(length)

    def number(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            sizes = batch[at].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(sizes, kind="stable")
            new = np.r_[True, np.diff(sizes[order]) != 0] if len(sizes) else np.zeros(0, bool)
            starts = np.flatnonzero(new)
            counts = np.diff(np.r_[starts, len(sizes)])
            ranks = np.empty(len(sizes), np.int64)
            ranks[order] = np.arange(len(sizes)) - np.repeat(starts, counts) + seen[sizes[order]]
            seen[sizes[order][starts]] += counts
            extra = [pa.array(np.full(len(sizes), task, np.int32)), pa.array(ranks)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*names, "task", "rank"])

    checked = pieces.withColumn(
        length, F.when(F.col(length) <= capacity, F.col(length)).when(F.col(length).isNotNull(), F.raise_error(F.lit("piece too long")))
    )
    fields = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    numbered = out.save(checked.mapInArrow(number, f"{fields}, task int, rank long"), "numbered-pieces")
    counts = out.save(numbered.where(F.col(length) > 0).groupBy(F.col(length).alias("size"), "task").agg(F.count("*").alias("n")), "lengths")
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_plan(histogram, capacity)
    before = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(F.col("size").alias("_size"), F.col("task").alias("_task"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    joined = numbered.join(bases, (F.col(length) == F.col("_size")) & (F.col("task") == F.col("_task")), "left")

    def place(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        size, rank, count, first, offset = np.array(plan, np.int64).reshape(-1, 5).T
        order = np.lexsort((rank, size))
        size, rank, first, offset = size[order], rank[order], first[order], offset[order]
        low, high = np.searchsorted(size, np.arange(capacity + 1)), np.searchsorted(size, np.arange(capacity + 1), "right")
        for batch in batches:
            sizes = batch[at].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            wanted = batch["rank"].to_numpy() + batch["_base"].fill_null(0).to_numpy()
            slot = np.zeros(len(sizes), np.int64)
            for value in np.unique(sizes[sizes > 0]):
                own = np.flatnonzero(sizes == value)
                slot[own] = low[value] + np.searchsorted(rank[low[value] : high[value]], wanted[own], "right") - 1
            none = sizes == 0
            if len(first):
                places = [first[slot] + wanted - rank[slot], offset[slot]]
            else:
                places = [sizes, sizes]
            yield pa.RecordBatch.from_arrays(
                [*(batch[i] for i in range(len(names))), *(pa.array(p, mask=none) for p in places)], [*names, "sequence_id", "offset"]
            )

    return joined.select(*names, "rank", "_base").mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, out: Outputs, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of all documents with their place in a sequence and the CRC-32 of their ids.

    Texts are written as token files under ``out`` and packed from there; only a
    document longer than ``capacity`` is cut.
    """
    files = out.save(write_token_files(docs, out.path("tokens"), tokenizer, end_id), "files")
    pieces = read_token_files(files, capacity).select(
        F.col("id").alias("doc_id"), "piece", F.col("at").alias("start"), "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(pieces, capacity, out)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Every document's pieces in sequences of ``capacity`` ids, id 0 after each document.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, Outputs(spark, None, "packed-documents"), path, 0, capacity)
