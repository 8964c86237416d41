"""Secrets in texts, narrowed down by an inverted index of trigrams.

Each rule's regular expression yields the trigrams that any match must hold,
as alternatives of sets. The index lists, for every trigram that a rule asks
for, the documents that hold it; intersecting the lists leaves the documents
a rule has to read. Rules without such trigrams read every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from re import _constants as kinds
from re import _parser as regular_expressions

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.stored import stored

MOST_ALTERNATIVES = 64
BLOCK_PARTS = 1000


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and the least length of the group that holds the secret itself."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Patterns of widely used key formats.
BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"AIza[0-9A-Za-z_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def required_trigrams(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams of which a match holds at least one set in full; None if there needn't be any."""
    def ended(runs: tuple[str, ...]) -> tuple[str, ...]:
        return (*(run for run in runs if len(run) > 2), "")

    def extend(found: set[tuple[str, ...]], nodes) -> set[tuple[str, ...]]:
        for kind, value in nodes:
            before = found
            if kind is kinds.LITERAL:
                found = {(*runs[:-1], runs[-1] + chr(value).lower()) for runs in found}
            elif kind is kinds.SUBPATTERN:
                found = extend(found, value[-1])
            elif kind is kinds.BRANCH:
                found = set().union(*(extend(found, branch) for branch in value[1]))
            elif kind is kinds.IN and len(value) <= 5 and all(k is kinds.LITERAL for k, _ in value):
                found = set().union(*(extend(found, [option]) for option in value))
            elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
                found = found | extend(found, value[2])
            elif kind is not kinds.AT:
                found = set(map(ended, found))
            if len(found) > MOST_ALTERNATIVES:
                found = set(map(ended, before))
        return found

    alternatives = {frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2))
                    for runs in extend({("",)}, regular_expressions.parse(pattern))}
    if frozenset() in alternatives:
        return None
    return sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: Sequence[str], id_col: str, text_col: str) -> DataFrame:
    """Postings: ``trigram`` and ``doc`` for every document that holds it in either case."""
    lower = docs.select(F.col(id_col).alias("doc"), F.lower(text_col).alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select("doc", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc`` and the ``kinds`` whose trigram query it meets."""
    names = ("kind", "alternative", "needed", "trigram")
    rows = [F.struct(*[F.lit(value).alias(name) for name, value in zip(names, (kind, number, len(needed), trigram), strict=True)])
            for kind, sets in queries.items() for number, needed in enumerate(sets) for trigram in sorted(needed)]
    asked = postings.sparkSession.range(1).select(F.inline(F.array(*rows)))
    return (postings.join(F.broadcast(asked), "trigram")  # a few rows per rule
            .groupBy("doc", "kind", "alternative", "needed").agg(F.count_distinct("trigram").alias("held"))
            .where("held = needed").groupBy("doc").agg(F.collect_set("kind").alias("kinds")))


def key_trigrams(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> list[str]:
    """The rarest trigram of every set; a text without any of them meets no trigram query."""
    documents = {r["trigram"]: r["count"] for r in postings.groupBy("trigram").count().collect()}  # a row per trigram asked for
    return sorted({min(sorted(needed), key=lambda t: documents.get(t, 0)) for sets in queries.values() for needed in sets})


def no_spans() -> Column:
    return F.array().cast("array<struct<kind:string,start:int,end:int>>")


def spans(rule: SecretRule, text: Column) -> Column:
    """Kind, start and end (code points, end exclusive) of all matches of a rule, from the text between them."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    secrets = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), matches.alias("match"), secrets.alias("secret"))
    start = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))

    def span(begin: Column, end: Column) -> Column:
        return F.struct(F.lit(rule.kind).alias("kind"), begin.alias("start"), end.alias("end"))

    def add(so_far: Column, part: Column) -> Column:
        begin = so_far["at"] + F.length(part["before"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        found = F.when(F.length(part["secret"]) >= rule.least, F.array_append(so_far["found"], span(begin, end)))
        return F.struct(end.alias("at"), F.coalesce(found, so_far["found"]).alias("found"))

    def add_block(so_far: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: span(so_far["at"] + s["start"], so_far["at"] + s["end"]))
        return F.struct((so_far["at"] + block["at"]).alias("at"), F.concat(so_far["found"], moved).alias("found"))

    # Appending copies a list, so the spans of a text with very many are gathered in blocks.
    def blocks(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK_PARTS))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(parts, first, BLOCK_PARTS), start, add))

    return F.aggregate(F.flatten(F.transform(F.array(parts), blocks)), start, add_block)["found"]


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + MORE_RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` of every document: kind, start and end, ordered by start and then by rule.

    Null and empty texts have no spans. Repeated rows stay, and rows that
    share an id are each read for the rules that any of them may match. Only
    texts with one of the index's key trigrams travel to their candidate list;
    rules that read every text do so where it is read.
    """
    queries = {rule.kind: required_trigrams(rule.pattern) for rule in rules}
    indexed = {kind: sets for kind, sets in queries.items() if sets}
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = [F.when(text.rlike(rule.pattern), spans(rule, text)).otherwise(no_spans()) for rule in rules if rule.kind not in indexed]
    found = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.concat(no_spans(), *scanned).alias("_found"))
    if indexed:
        trigrams = sorted(set().union(*(s for sets in indexed.values() for s in sets)))
        postings = stored(trigram_index(docs, trigrams, id_col, text_col), "trigram-index")
        has_key = reduce(or_, [F.contains("_lower", F.lit(t)) for t in key_trigrams(postings, indexed)])
        found = (found.withColumn("_lower", F.lower("_text")).select("_id", "_found", F.when(has_key, F.col("_text")).alias("_text"))
                 .join(candidates(postings, indexed), F.col("_id").eqNullSafe(F.col("doc")), "left"))
        verified = [F.when(F.array_contains("kinds", rule.kind) & F.col("_text").isNotNull(), spans(rule, F.col("_text"))).otherwise(no_spans())
                    for rule in rules if rule.kind in indexed]
        found = found.withColumn("_found", F.concat("_found", *verified))
    place = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.kind, i)])
    ordered = F.array_sort(F.transform("_found", lambda s: F.struct(
        s["start"].alias("start"), place[s["kind"]].alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select(F.col("_id").alias(id_col), F.transform(ordered, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
