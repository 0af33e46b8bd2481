"""Secrets in documents, found through a trigram index, in Spark SQL expressions alone.

The index lists for each trigram the documents that hold it. A rule's pattern says which
trigrams its matches must hold; the lists of those are intersected, and only the documents
left are searched with the pattern. Rules without mandatory trigrams search every document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.trigrams import trigram_query

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and the least length of the text of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    # A run that is long enough as a whole; shorter runs never hold a match.
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("platform_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    # Only a run's beginning can begin a match; otherwise each "eyJ" in a long run would search the rest of it.
    SecretRule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def no_spans() -> Column:
    return F.array().cast(SPANS)


def match_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Places of a rule's matches in a text, from left to right, in code points.

    The texts between the matches give their places: a match begins where the gap before it ends.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.zip_with(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches)), matches, lambda gap, m: F.struct(gap.alias("gap"), m.alias("match")))

    def place(done: Column, piece: Column) -> Column:
        start = done["end"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        value = F.char_length(F.regexp_extract(piece["match"], rule.pattern, rule.group))
        return F.struct(end.alias("end"), F.when(value >= rule.least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("end"), no_spans().alias("spans"))
    return F.when(F.rlike(text, pattern), F.aggregate(pieces, start, place, lambda done: done["spans"])).otherwise(no_spans())


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, address) for every document that holds one of the trigrams, in either case."""
    lowered = docs.select("_address", F.lower("_text").alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select(F.explode(held).alias("trigram"), "_address")


def rule_candidates(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame | None:
    """(address, candidate rules): documents in all posting lists of an alternative of a rule's query."""
    terms = [
        (rule.kind, number, len(alternative), trigram)
        for rule in rules
        for number, alternative in enumerate(trigram_query(rule.pattern))
        for trigram in alternative
    ]
    if not terms:
        return None
    postings = trigram_postings(docs, sorted({term[-1] for term in terms}))
    # One row for each trigram of a rule: as small as the rules are.
    wanted = F.broadcast(docs.sparkSession.createDataFrame(terms, "kind string, alternative int, size int, trigram string"))
    shared = postings.join(wanted, "trigram").groupBy("_address", "kind", "alternative", "size").agg(F.count_distinct("trigram").alias("held"))
    return shared.where("held = size").groupBy("_address").agg(F.collect_set("kind").alias("_candidates"))


def find_secrets(docs: DataFrame, keep: list[str], rules: tuple[SecretRule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns `keep` of docs with secrets: the spans of all rules' matches in the whole text.

    A span has start and end (code points from 0, the end not included), kind and the rule's
    rank. Spans are in the order of their start, then of the rules. Matches of one rule don't
    overlap; those of several rules may. Null and empty texts have none. Documents with equal
    or null keys share index entries, which costs a search but changes no result.
    """
    kept = [name for name in keep if name.lower() not in {"secrets", "_text", "_address", "_candidates"}]
    own = docs.select(*kept, F.coalesce(docs[text].cast("string"), F.lit("")).alias("_text"), F.xxhash64(docs[key]).alias("_address"))
    candidates = rule_candidates(own, rules)
    own = own.withColumn("_candidates", F.array().cast("array<string>")) if candidates is None else own.join(candidates, "_address", "left")
    found = []
    for rank, rule in enumerate(rules):
        spans = match_spans(F.col("_text"), rule, rank)
        indexed = all(trigram_query(rule.pattern))
        found.append(F.when(F.array_contains("_candidates", rule.kind), spans).otherwise(no_spans()) if indexed else spans)
    return own.select(*kept, F.array_sort(F.concat(*found)).alias("secrets"))


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with each stretch of overlapping or touching secrets replaced by a mark."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        apart = (span["start"] > done["end"]) | (done["end"] == 0)
        return F.struct(
            F.when(apart, F.concat(done["text"], gap, F.lit(mark))).otherwise(done["text"]).alias("text"),
            F.greatest(done["end"], span["end"]).alias("end"),
        )

    rest = F.aggregate(secrets, start, cut, lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.char_length(text))))
    return F.when(F.size(secrets) > 0, rest).otherwise(text)
