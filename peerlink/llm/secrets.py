"""Credentials in texts, found by patterns that an index of trigrams is asked about first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlink.llm.spans import located, matches, summarise
from peerlink.storage import Outputs

# Kind, pattern, and the group and length that a match needs to count.
RULES = {
    "assign": (
        r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "github": (r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    "jwt": (r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    "key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
}

# A pattern's alternatives are spelt out up to this many strings; beyond it the pattern asks less of the index.
MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Lower-case trigrams that a match must contain: at least one of the sets, in full.

    Follows the pattern's parse: runs of characters with few choices are spelt
    out, and every string that a match must contain gives the set of its
    trigrams.  A result that holds an empty set says that the index cannot help.
    """
    from re import _constants as C, _parser

    def characters(op, arg) -> set[str] | None:
        if op is C.LITERAL:
            return {chr(arg).lower()}
        if op is C.IN and all(o is C.LITERAL for o, _ in arg):
            return {chr(a).lower() for _, a in arg}
        return None

    def walk(parsed) -> list[frozenset[str]]:
        """Alternatives of required trigrams for a sequence of parts."""
        need: list[frozenset[str]] = [frozenset()]
        run = {""}

        def close() -> None:
            nonlocal need, run
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
            need = [a | b for a in need for b in sets]
            run = {""}

        for op, arg in parsed:
            some = characters(op, arg)
            if some is None and op is C.SUBPATTERN and all(characters(*x) for x in arg[-1]):
                some = {""}
                for part in arg[-1]:
                    some = {a + b for a in some for b in characters(*part)}
            if some is None and op is C.MAX_REPEAT and arg[:2] == (0, 1) and len(arg[2]) == 1 and characters(*arg[2][0]):
                some = {"", *characters(*arg[2][0])}
            if some is not None and len(run) * len(some) <= MOST_STRINGS:
                run = {a + b for a in run for b in some}
                continue
            close()
            if op is C.BRANCH or op is C.SUBPATTERN:
                options = arg[1] if op is C.BRANCH else [arg[-1]]
                inner = [s for option in options for s in walk(option)]
                need = [a | b for a in need for b in inner]
            elif op is C.MAX_REPEAT and arg[0] > 0:
                need = [a | b for a in need for b in walk(arg[2])]
            elif some is not None:
                run = some
        close()
        return need

    found = set(walk(_parser.parse(pattern)))
    return sorted((s for s in found if not any(o < s for o in found)), key=sorted)


def postings(docs: DataFrame, trigrams: list[str], id: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index restricted to some lower-case trigrams: rows ``trigram``, ``id``, each pair once."""
    lower = F.lower(F.col(text))
    held = F.array_compact(F.array(*[F.when(F.contains(lower, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select(F.col(id).alias("id"), F.explode(held).alias("trigram")).distinct()


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Columns ``id`` and ``rules``: the rules whose trigram query a document's postings satisfy."""
    clauses = [(kind, n, t, len(clause)) for kind, query in queries.items() for n, clause in enumerate(query) for t in sorted(clause)]
    terms = index.sparkSession.createDataFrame(clauses, "rule string, clause int, trigram string, size int")
    return (
        index.join(F.broadcast(terms), "trigram")  # a row per trigram of the rules, whatever the size of the corpus
        .groupBy("id", "rule", "clause", "size")
        .count()
        .where("count = size")
        .groupBy("id")
        .agg(F.collect_set("rule").alias("rules"))
    )


def find_secrets(docs: DataFrame, out: Outputs, rules: dict = RULES, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every credential in whole texts: columns ``id``, ``row``, ``kind``, ``value``, ``start``, ``end``.

    The patterns' trigram queries are answered from an inverted index of the
    trigrams they name, and only documents that satisfy a query are searched for
    its pattern; patterns without mandatory trigrams search every text.  ``row``
    tells apart documents; one without findings has a single row with nulls.
    Rows with a null id are not in the index and are searched for every pattern.
    """
    queries = {kind: trigram_query(rule[0]) for kind, rule in rules.items()}
    asked = {k: q for k, q in queries.items() if all(q)}
    terms = sorted({t for q in asked.values() for clause in q for t in clause})
    wanted = out.save(candidates(postings(docs, terms, id, text), asked), "candidates")
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(wanted, "id", "left")

    def search(kind: str):
        pattern, group, length = rules[kind]
        found = matches(F.col("text"), pattern, kind)
        if kind not in asked:
            return found
        likely = F.col("id").isNull() | F.coalesce(F.array_contains("rules", kind), F.lit(False))
        return F.when(likely, found)

    found = located(rows, F.flatten(F.array_compact(F.array(*[search(kind) for kind in rules]))), ["id"])
    enough = F.lit(False)
    for kind, (pattern, group, length) in rules.items():
        enough |= (F.col("kind") == kind) & (F.length(F.regexp_extract("value", pattern, group)) >= length)
    fails = F.col("kind").isNotNull() & ~enough
    return found.select("id", "row", *[F.when(~fails, F.col(c)).alias(c) for c in ("kind", "value", "start", "end")])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials per document: counts of the three base kinds, a digest of their places, and all places.

    ``base_sha256`` digests the base findings, assignments, access keys and hexadecimal strings; ``spans`` lists these and all others.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_secrets(docs, Outputs(spark, None, "document-secrets"))
    return summarise(found, ["assign", "access", "hex"], list(RULES))
