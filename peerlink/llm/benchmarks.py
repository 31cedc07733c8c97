"""Documents that contain items of a benchmark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerlink.storage import Outputs

# Words between the windows of a document.
STRIDE = 4

# Window lengths in words, and the words of the shortest item looked for with each.  A copy that reaches ``SIMILARITY``
# lacks at most a ninth of the item's shingles, so one of its unchanged stretches has room for a window at any alignment.
SIZES = {4: 7, 8: 19, 16: 35}

# Bits in which the fingerprints of a window and of an item's may differ.
DISTANCE = 3

# Words per shingle, and the weighted similarity from which on a passage counts as the item.
SHINGLE = 5
SIMILARITY = 0.8

# Item fingerprints that are sent to all tasks at once; more are looked for in several passes.
MOST_FINGERPRINTS = 500_000

_ONES = 0x0101010101010101


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def window_fingerprints(rows: DataFrame, keys: list[str], sizes: list[int]) -> DataFrame:
    """SimHash of every window of ``words``: columns ``keys``, ``at`` (first word), ``size``, ``bits``.

    Windows start at every ``STRIDE``-th word.  Each of eight longs holds, a byte
    each, how many of the words' hashes have eight of the 64 bits set; a window
    twice as long is the sum of two.  ``rows`` must be partitioned by ``keys``,
    which tell its rows apart.
    """
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    count = F.floor(F.size("words") / STRIDE).cast("int")
    rows = rows.withColumn("hashes", hashes)
    groups = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice("hashes", i * STRIDE + 1, STRIDE))
    step = rows.where(count > 0).select(*keys, F.posexplode(groups).alias("step", "h"))
    planes = [f"p{j}" for j in range(8)]
    ones = F.lit(_ONES)
    sums = step.select(
        *keys, "step", *[reduce(Column.__add__, [F.shiftrightunsigned(F.get("h", i), j).bitwiseAND(ones) for i in range(STRIDE)]).alias(p) for j, p in enumerate(planes)]
    )
    order = Window.partitionBy(*keys).orderBy("step")
    size, found = STRIDE, []
    while True:
        if size in sizes:
            rise = F.lit((63 - size // 2) * _ONES)
            marks = [F.shiftleft(F.shiftrightunsigned(F.col(p) + rise, 6).bitwiseAND(ones), j) for j, p in enumerate(planes)]
            found.append(f"f{size}")
            sums = sums.withColumn(f"f{size}", reduce(Column.bitwiseOR, marks))
        if size >= max(sizes):
            break
        sums = sums.select(*keys, "step", *found, *[(F.col(p) + F.lead(p, size // STRIDE).over(order)).alias(p) for p in planes])
        size *= 2
    each = F.explode(F.array(*[F.struct(F.lit(int(f[1:])).alias("size"), F.col(f).alias("bits")) for f in found]))
    return sums.select(*keys, (F.col("step") * STRIDE).alias("at"), each.alias("w")).select(*keys, "at", "w.*").where("bits is not null")


def item_fingerprints(items: DataFrame) -> DataFrame:
    """SimHash of every window of an item (``item``, ``words``) of the size it is looked for with."""
    size = reduce(lambda rest, s: F.when(F.size("words") >= SIZES[s], s).otherwise(rest), SIZES, F.lit(None))
    shifted = items.withColumn("own", size).where("own is not null").select(
        "item", "own", F.posexplode(F.transform(F.sequence(F.lit(1), F.lit(STRIDE)), lambda i: F.slice("words", i, F.size("words")))).alias("shift", "words")
    )
    found = window_fingerprints(shifted.repartition("item", "shift", "own"), ["item", "shift", "own"], list(SIZES))
    return found.where("size = own").select("item", (F.col("at") + F.col("shift")).alias("offset"), "size", "bits")


def _blocks(bits: Column) -> Column:
    """One part of the fingerprint more than ``DISTANCE``: near ones agree in a part at least."""
    width = 64 // (DISTANCE + 1)
    return F.array(*[F.struct(F.lit(k).alias("part"), F.shiftrightunsigned(bits, k * width).bitwiseAND((1 << width) - 1).alias("value")) for k in range(DISTANCE + 1)])


def contained_items(
    docs: DataFrame, items: DataFrame, out: Outputs, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Benchmark items found in documents: ``id``, ``item``, and its best place: ``start`` (word), ``similarity``.

    Windows of a document are candidates if their SimHash is within ``DISTANCE`` bits of that of a part of the item, at any
    alignment.  The passage of the item's length in that place then counts if
    its similarity to the item is at least ``SIMILARITY``: the generalised
    Jaccard similarity of their five-word shingles, weighted by how often they
    occur.  Every such copy is found.  Case does not matter.  Items of under
    seven words, and null ones, are too short to tell and match nothing.
    """
    texts = items.select(F.col(item).alias("item"), _words(F.col(item_text)).alias("words")).distinct()
    marks = out.save(item_fingerprints(texts), "item-fingerprints")
    sizes = sorted(r["size"] for r in marks.select("size").distinct().collect())  # at most all of SIZES
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = "id bigint, body bigint, item bigint, start int"
    if not sizes:
        return docs.sparkSession.createDataFrame([], schema).select("id", "item", "start", F.lit(0.0).alias("similarity"))
    spread = rows.withColumn("row", F.monotonically_increasing_id()).repartition("row")
    windows = window_fingerprints(spread.select("row", "id", F.xxhash64("text").alias("body"), _words(F.col("text")).alias("words")), ["row", "id", "body"], sizes)
    passes = -(-marks.count() // MOST_FINGERPRINTS)
    found = []
    for k in range(passes):
        some = marks.where(F.pmod(F.xxhash64("bits"), F.lit(passes)) == k).select("item", "offset", "size", F.col("bits").alias("wanted"), F.explode(_blocks(F.col("bits"))).alias("block"))
        probes = windows.select("id", "body", "at", "size", "bits", F.explode(_blocks(F.col("bits"))).alias("block"))
        near = probes.join(F.broadcast(some), ["size", "block"]).where(F.bit_count(F.col("bits").bitwiseXOR(F.col("wanted"))) <= DISTANCE)
        found.append(near.select("id", "body", "item", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")))
    candidates = out.save(reduce(DataFrame.unionByName, found).distinct(), "candidates")
    return _verified(rows, texts, candidates)


def _verified(rows: DataFrame, texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates whose passage is similar enough to the item, with that similarity."""
    named = candidates.select(F.col("id").alias("_id"), "body", "item", "start").join(texts.select("item", F.col("words").alias("wanted")), "item")
    passages = rows.join(named, F.col("id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("body"))).select(
        "id", "body", "item", "start", "wanted", F.slice(_words(F.col("text")), F.col("start") + 1, F.size("wanted")).alias("words")
    ).distinct()

    def shingles(words: str) -> Column:
        last = F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(words, i, SHINGLE), " "))

    key = ["id", "body", "item", "start"]
    both = passages.select(*key, F.explode(shingles("words")).alias("s"), F.lit(1).alias("p"), F.lit(0).alias("q")).unionByName(
        passages.select(*key, F.explode(shingles("wanted")).alias("s"), F.lit(0).alias("p"), F.lit(1).alias("q"))
    )
    weights = both.groupBy(*key, "s").agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    scored = weights.groupBy(*key).agg((F.sum(F.least("p", "q")) / F.sum(F.greatest("p", "q"))).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before")))
    found = scored.where(F.col("similarity") >= SIMILARITY).groupBy("id", "item").agg(best.alias("best"))
    return found.select("id", "item", (-F.col("best.before")).alias("start"), "best.similarity")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where items of the benchmark table occur in documents."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = contained_items(docs, items, Outputs(spark, None, "contaminated-documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "start", "similarity")
