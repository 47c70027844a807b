"""Secrets in texts, found through an index of the letter triples their patterns need.

Each rule is a regular expression.  From the pattern itself comes a Boolean
query over trigrams: alternatives, each a set of trigrams that must all occur.
The index holds postings for those trigrams only, so it stays small.  A
document is scanned by a rule when the postings satisfy one alternative; a rule
without mandatory trigrams scans every document.  All of it runs as DataFrame
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.corpus import documents
from faultscope.llm.trigrams import mandatory_trigrams


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` is shorter than ``least`` are dropped."""
    name: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("bearer_web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("prefixed_key", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"),
)
BASE = ("assign", "access", "hex")


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings: per document row, those of ``trigrams`` its text holds in either case."""
    held = [F.when(F.contains(F.col("lowered"), F.lit(t)), F.lit(t)) for t in trigrams]
    return docs.withColumn("lowered", F.lower("text")).withColumn("postings", F.array_compact(F.array(*held))).drop("lowered")


def _spans(rule: Rule, order: int) -> Column:
    """The rule's matches as (start, end, order), from the lengths of matches and of the text between them."""
    matches = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    sizes = F.transform(matches, F.length)
    values = sizes if rule.group == 0 else F.transform(
        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)), F.length)
    gaps = F.transform(F.split("text", rule.pattern, -1), F.length)
    steps = F.zip_with(F.zip_with(gaps, sizes, lambda gap, size: F.struct(gap.alias("gap"), size.alias("size"))),
                       values, lambda s, value: F.struct(s.gap.alias("gap"), s.size.alias("size"), value.alias("value")))
    steps = F.filter(steps, lambda s: s["size"].isNotNull())         # the text after the last match
    none = F.array().cast("array<struct<start:int,order:int,end:int>>")
    walked = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda done, s: F.struct(
            (done["at"] + s["gap"] + s["size"]).alias("at"),
            F.when(s["value"] >= rule.least, F.concat(done["found"], F.array(F.struct(
                (done["at"] + s["gap"]).alias("start"), F.lit(order).alias("order"),
                (done["at"] + s["gap"] + s["size"]).alias("end"))))).otherwise(done["found"]).alias("found")))
    return F.when(F.regexp_like("text", F.lit(rule.pattern)), walked["found"]).otherwise(none)


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) the array ``spans`` of (start, order, end)
    by start, then rule order: code points from 0, end exclusive.

    Null and empty texts have no spans.  Repeated rows and null ids are scanned
    like any other; other columns are not read.
    """
    queries = [mandatory_trigrams(r.pattern) for r in rules]
    wanted = sorted({t for q in queries for alternative in q for t in alternative})
    indexed = trigram_index(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), wanted)
    found = []
    for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        spans = _spans(rule, order)
        if query:
            candidate = F.lit(False)
            for alternative in query:
                held = F.array_intersect("postings", F.array(*map(F.lit, alternative)))
                candidate = candidate | (F.size(held) == len(alternative))
            spans = F.when(candidate, spans).otherwise(F.array().cast("array<struct<start:int,order:int,end:int>>"))
        found.append(spans)
    return indexed.select("doc_id", F.sort_array(F.concat(*found)).alias("spans"))


def _listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(r.name) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["order"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents: counts of the base kinds, a digest of their spans, and all spans."""
    rows = scan(documents(spark, root))
    base = F.filter("spans", lambda s: s["order"] < len(BASE))
    count = lambda k: F.size(F.filter("spans", lambda s: s["order"] == k)).cast("bigint")
    return rows.select("doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(BASE)],
                       F.sha2(_listed(base, RULES), 256).alias("base_sha256"), _listed(F.col("spans"), RULES).alias("spans"))
