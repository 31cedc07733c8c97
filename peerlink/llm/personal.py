"""Personal data in texts: generous candidates, judged by boosted trees where their format alone does not settle it."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlink.llm.spans import located, matches, summarise
from peerlink.storage import Outputs

# Candidate patterns.  The first four kinds are accepted when they pass ``well_formed``; the others, and matches of
# the first four that fail, are for the trees to judge.  A run of characters is entered at its start only.
GENERATORS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z])[(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![A-Za-z])",
    "spelt_email": r"(?:(?<![A-Za-z0-9._-])|\G)[A-Za-z0-9._-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9.-]++",
}
BASE = ["email", "ip", "card", "phone"]

# Words before a number or an address that announce personal data.
ANNOUNCED = r"(?i)phone|tel|call|mobile|fax|mail|contact|card|visa|account|iban|ssn|address|\bip\b"

# Share of accepted candidates that must be right for a kind's threshold.
PRECISION = 0.95


def well_formed(kind: Column, value: Column) -> Column:
    """Whether a match is personal data by its format: number ranges, digit counts and check digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(False)
    )


def features() -> dict[str, Column]:
    """Format and context of a candidate as numbers; check digits and a leading plus are left out, since they make the labels."""
    value, before = F.col("value"), F.col("context")
    size = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    return {
        "length": F.length(value),
        "digits": size("[0-9]"),
        "letters": size("[A-Za-z]"),
        "dots": size("[.]"),
        "dashes": size("-"),
        "spaces": size(" "),
        "brackets": size("[()]"),
        "longest_run": F.coalesce(F.array_max(F.transform(F.split(value, "[^0-9]"), F.length)), F.lit(0)),
        "announced": before.rlike(ANNOUNCED).cast("int"),
        "after_space": before.rlike(r"(?:^|\s)[+(]?$").cast("int"),
        "after_letter": before.rlike("[A-Za-z]$").cast("int"),
    }


def propose(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """All candidates of all generators, overlapping ones included; a document without any gives a row with nulls."""
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    needs = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+")), "spelt_email": F.col("text").rlike(r"[(\[]at[)\]]")}
    some_digit = F.col("text").rlike("[0-9]")
    found = [F.when(needs.get(kind, some_digit), matches(F.col("text"), pattern, kind)) for kind, pattern in GENERATORS.items()]
    return located(rows, F.flatten(F.array_compact(F.array(*found))), ["id"])


def judge(candidates: DataFrame, out: Outputs, precision: float = PRECISION) -> DataFrame:
    """``candidates`` with ``accepted``: well formed, or above its kind's threshold by the trees.

    The trees learn from well-formed and malformed matches which formats and
    surroundings personal data has.  All candidates count: those that look the same
    to the trees are one row, weighted by their number.  A third of the candidates is held back to set each kind's
    threshold: the lowest score, in steps of 0.05, from which on the wanted
    share of matches is well formed.  A kind that reaches it nowhere, or candidates
    without both sorts of matches, add nothing to the well-formed matches.
    """
    digits = F.regexp_replace("value", "[^0-9]", "")
    personal = well_formed(F.col("kind"), F.col("value")) | (
        (F.col("kind") == "number") & F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    ) | ((F.col("kind") == "number") & F.col("context").rlike(r"\+$") & F.length(digits).between(10, 15))
    columns = features()
    assembler = VectorAssembler(inputCols=[f"_{n}" for n in columns], outputCol="_features", handleInvalid="keep")
    described = assembler.transform(
        candidates.withColumns(
            {"_label": F.coalesce(personal, F.lit(False)).cast("double")} | {f"_{n}": F.coalesce(c, F.lit(0)).cast("double") for n, c in columns.items()}
        )
    )
    held = F.pmod(F.xxhash64("value", "context", "kind"), F.lit(3)) == 0
    alike = described.where("kind is not null").groupBy("kind", "_label", held.alias("_held"), *[f"_{n}" for n in columns])
    known = assembler.transform(out.save(alike.agg(F.count("*").cast("double").alias("_weight")), "known"))
    sorts = known.where("not _held").agg(F.count_distinct("_label")).first()[0]
    certain = F.col("kind").isNotNull() & well_formed(F.col("kind"), F.col("value"))
    if sorts < 2:
        return candidates.withColumn("accepted", certain)
    trees = GBTClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight", maxIter=8, maxDepth=3, seed=7)
    model = trees.fit(known.where("not _held"))
    step = F.floor(vector_to_array("probability")[1] * 20)
    steps = model.transform(known.where("_held")).groupBy("kind", step.alias("step")).agg(
        F.sum(F.col("_label") * F.col("_weight")).alias("right"), F.sum("_weight").alias("all")
    )
    thresholds: dict[str, int] = {}
    seen: dict[str, tuple] = {}
    for r in sorted(steps.collect(), key=lambda r: -r["step"]):  # at most 21 steps a kind
        right, total = seen.get(r["kind"], (0, 0))
        seen[r["kind"]] = right, total = right + r["right"], total + r["all"]
        if right >= precision * total:
            thresholds[r["kind"]] = r["step"]
    above = F.lit(False)
    for kind, least in thresholds.items():
        above |= (F.col("kind") == kind) & (step >= least)
    return model.transform(described).select(*candidates.columns, (certain | (F.col("kind").isNotNull() & above)).alias("accepted"))


def find_personal_data(docs: DataFrame, out: Outputs, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Accepted personal data: columns ``id``, ``row``, ``kind``, ``value``, ``start``, ``end``, ``base``.

    ``row`` tells apart documents; one without findings has rows with nulls only.
    ``base`` is true for well-formed matches of the first four kinds.
    """
    candidates = out.save(propose(docs, id, text), "candidates")
    judged = judge(candidates, out)
    kept = [F.when(F.col("accepted"), F.col(c)).alias(c) for c in ("kind", "value", "start", "end")]
    return judged.select("id", "row", *kept, F.coalesce(well_formed(F.col("kind"), F.col("value")), F.lit(False)).alias("base"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and digest of the well-formed kinds, and all places to redact."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(docs, Outputs(spark, None, "document-personal-data"))
    return summarise(found, BASE, list(GENERATORS), F.col("base"))
