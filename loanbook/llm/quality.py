"""Document quality as a ledger of rule bits, judged by versioned policies.

Every text is read once: its measurements and one bit per failed rule go into
the ledger. A policy is a set of rules with a name, so a new policy, or a
study of what each rule removes, reads the stored bits and never the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.batches import add_text_columns

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8

MEASURES = [("n_words", T.LongType()), ("word_chars", T.LongType()), ("n_symbols", T.LongType()),
            ("n_lines", T.LongType()), ("n_dup_lines", T.LongType()), ("n_repeat_words", T.LongType()),
            ("all_upper", T.BooleanType())]


def rules() -> dict[str, Column]:
    """Each rule's name and the condition under which a document fails it.

    A rule's place is its bit in stored ledgers, so new rules go to the end.
    """
    c = F.col
    return {
        "too_few_words": c("n_words") < 20,
        "repeated_passages": 100 * c("n_repeat_words") > 30 * c("n_words"),
        "repeated_lines": 100 * c("n_dup_lines") > 30 * c("n_lines"),
        "many_symbols": 10 * c("n_symbols") > c("n_words"),
        "odd_word_length": (c("word_chars") < 2 * c("n_words")) | (c("word_chars") > 20 * c("n_words")),
        "all_upper_case": c("all_upper"),
    }


POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("too_few_words", "repeated_passages"),
    "prose-1": ("too_few_words", "repeated_passages", "repeated_lines", "many_symbols", "odd_word_length",
                "all_upper_case"),
}


def repeated_words(words: Sequence[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more, the first occurrence included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for j in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[j:j + n]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(windows, again))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measure(text: str | None) -> tuple:
    """The measurements of one text, in the order of ``MEASURES``; null counts as empty."""
    data = (text or "").encode()
    words = data.split()
    white = len(data) - len(data.translate(None, WHITE_SPACE))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text or "") - white, len(data) - len(data.translate(None, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words), (text or "").isupper())


def quality_ledger(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """One row per document: ``keep`` columns, measurements, and ``fail_bits`` with a bit per failed rule.

    A null or empty text measures zero throughout and fails ``too_few_words``.
    Repeated documents each keep their row. Other input columns are left out.
    """
    measured = add_text_columns(docs, MEASURES, lambda texts: list(zip(*map(measure, texts))), keep, text_col)
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, failed in enumerate(rules().values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("fail_bits", total)


def policy_mask(names: Sequence[str]) -> int:
    """The bits of the named rules."""
    order = list(rules())
    return sum(1 << order.index(name) for name in set(names))


def passes(policy: str, policies: Mapping[str, Sequence[str]] = POLICIES, bits: str = "fail_bits") -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col(bits).bitwiseAND(F.lit(policy_mask(policies[policy])).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and documents that dropping it alone would bring back.

    Documents are first counted per pattern of bits, of which there are at
    most 2 to the number of rules; an empty ledger gives zeros.
    """
    order, mask = list(rules()), policy_mask(policies[policy])
    patterns = ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    one = ledger.sparkSession.createDataFrame([(r, 1 << order.index(r)) for r in policies[policy]], "rule string, bit long")
    failed = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (one.join(patterns, failed, "left").groupBy("rule")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("failed_alone")))
