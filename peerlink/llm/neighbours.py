"""Exact search for the vectors with the greatest inner products, spared by distances to pivots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlink.storage import Outputs

# Vectors whose distance to every row is known beforehand.
PIVOTS = 32
# Most candidates and queries that one task compares at a time.
BLOCK_ROWS = 32_768
QUERY_ROWS = 16_384


def matrix(lists, width: int = 0):
    """A pyarrow array of number lists as rows of a matrix; shorter lists end in zeros."""
    import numpy as np

    at = lists.offsets.to_numpy()
    size = np.diff(at)
    width = max(width, int(size.max(initial=0)))
    out = np.zeros((len(lists), width), lists.values.type.to_pandas_dtype())
    out[np.arange(width) < size[:, None]] = lists.values.to_numpy()[at[0] : at[-1]]
    return out


def distances(rows, pivots):
    """Euclidean distances of all rows to all pivots, a row of the result for each pivot."""
    import numpy as np

    rows, pivots = rows.astype(np.float64), pivots.astype(np.float64)
    squares = (pivots**2).sum(1)[:, None] + (rows**2).sum(1) - 2 * (pivots @ rows.T)
    return np.sqrt(np.maximum(squares, 0))


def best_of_block(query, own, ids, rows, bounds, k: int, slack: float):
    """Places and scores of the ``k`` best rows for ``query`` (id ``own``), ties to the smaller id.

    ``bounds`` has the greatest score that each row can reach.  Rows are scored in
    falling order of it, in growing parts, until the next one cannot reach the
    ``k`` th score so far; ``slack`` covers rounding.
    """
    import numpy as np

    order = np.argsort(-bounds)
    best, scores, at, step = np.zeros(0, np.int64), np.zeros(0, rows.dtype), 0, 8 * k
    while at < len(order) and (len(best) < k or bounds[order[at]] + slack >= scores[-1]):
        part = order[at : at + step]
        part = part[ids[part] != own]
        best, scores = np.r_[best, part], np.r_[scores, rows[part] @ query]
        if len(best) > k:
            near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            best, scores = best[near], scores[near]
        first = np.lexsort((ids[best], -scores))[:k]
        best, scores, at, step = best[first], scores[first], at + step, 2 * step
    return best, scores


def _compare(k: int):
    """A task's function: a block of candidates against a group of queries."""

    def run(queries, candidates):
        import numpy as np
        import pyarrow as pa

        width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (queries, candidates) if len(t))
        asked, rows = (matrix(t["vector"].combine_chunks(), width) if len(t) else None for t in (queries, candidates))
        found = []
        if asked is not None and rows is not None:
            greatest = max(float(np.abs(m.astype(np.float64)).max(initial=0)) for m in (asked, rows))
            exact = 4 * greatest**2 * width < 2**53  # whole numbers that doubles hold
            if exact:
                asked, rows = asked.astype(np.float64), rows.astype(np.float64)
            far = np.ascontiguousarray(matrix(candidates["far"].combine_chunks()).T)
            near = matrix(queries["far"].combine_chunks())
            norms, own_norms = ((m.astype(np.float64) ** 2).sum(1) for m in (rows, asked))
            slack = 0.5 if exact else 1e-6 * (norms.max() + own_norms.max())
            ids = candidates["id"].to_numpy()
            least, gap = np.empty(len(ids)), np.empty(len(ids))
            for query, own, to_pivots, norm in zip(asked, queries["id"].to_pylist(), near, own_norms):
                least[:] = 0  # no row is nearer than its distance to a pivot differs from the query's
                for pivot, distance in zip(far, to_pivots):
                    np.maximum(least, np.abs(np.subtract(pivot, distance, out=gap), out=gap), out=least)
                best, scores = best_of_block(query, own, ids, rows, (norms + norm - least**2) / 2, k, slack)
                found.append((np.full(len(best), own), ids[best], scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def greatest_products(
    vectors: DataFrame, is_query: Column, k: int, out: Outputs, id: str = "vec_id", vector: str = "vector", pivots: int = PIVOTS
) -> DataFrame:
    """The ``k`` rows with the greatest inner product for each query: ``query_id, rank, vec_id, score``.

    ``vector`` is a list of whole numbers; queries are the rows where ``is_query``
    holds, and every row with another id is a candidate.  Ranks start at 1; equal
    scores go to the smaller id.  A query with fewer than ``k`` candidates gets
    them all.

    Distances of all rows to a few pivots are stored first.  By the triangle
    inequality they bound the distance of any two rows from below, and so their
    product from above.  Queries and candidates meet in blocks, every pair of
    blocks in one task; there each query takes candidates in the order of
    their bounds and stops when no other can be among its best.

    Null ids, null vectors and vectors with a null take no part.  Shorter vectors
    count as ending in zeros.  Repeated candidates each take a place; an id with
    several query rows asks with the greatest of its vectors in list order.
    Products must fit in 64 bits.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    # The pivots are a fixed number of rows, whatever the size of the table.
    chosen = [r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id", "vector").limit(pivots).collect()]

    def measure(batches):
        import pyarrow as pa

        fixed = pa.array(chosen, pa.list_(pa.int64()))
        for batch in batches:
            rows = matrix(batch["vector"], matrix(fixed).shape[1])
            far = pa.array(list(distances(rows, matrix(fixed, rows.shape[1])).T), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, far], [*batch.schema.names, "far"])

    measured = out.save(rows.mapInArrow(measure, "id long, vector array<long>, asks boolean, far array<double>"), "distances")
    queries = measured.where("asks").groupBy("id").agg(F.max(F.struct("vector", "far")).alias("row")).select("id", "row.*")
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-measured.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("block", every(blocks))
    dealt = measured.drop("asks").withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int"))
    pairs = asked.groupBy("block", "group").cogroup(dealt.withColumn("group", every(groups)).groupBy("block", "group"))
    best = pairs.applyInArrow(_compare(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embedding: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for a vector with a null, NaN or infinite one."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """For every ``every`` th embedding by vec_id, the ``k`` others with the greatest inner product in whole numbers."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", whole_numbers("embedding").alias("vector"))
    return greatest_products(rows, F.col("vec_id") % every == 0, k, Outputs(spark, None, "nearest_embeddings"))
