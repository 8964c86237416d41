"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its hashed character n-grams. Each n-gram's value is the
log ratio of how often toxic and clean labelled texts hold it; a logistic
regression over these scaled values gives the score. Only the n-grams that
tell the classes apart most are kept, so a model is a few thousand weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.batches import add_text_columns
from loanbook.llm.shipping import ship_library
from loanbook.llm.stored import stored

ORDERS = (3, 4, 5, 6)
BUCKET_BITS = 19
FIRST_LETTER, LETTERS = 0x61, 0x250


def letter_codes() -> np.ndarray:
    """Code of each character below U+0250: its lower-case letter, or 32 for anything else."""
    lower = [chr(c).lower() if chr(c).isalpha() else " " for c in range(LETTERS)]
    return np.array([ord(c) if len(c) == 1 else 32 for c in lower], np.uint32)


CODES = letter_codes()


def buckets(text: str) -> np.ndarray:
    """Hash bucket of every character n-gram of ``text``, repeats included; letters beyond U+0250 keep their code."""
    raw = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(raw < LETTERS, CODES[np.minimum(raw, LETTERS - 1)], raw)
    codes = codes[1:][(codes[1:] != 32) | (codes[:-1] != 32)]  # runs of other characters are one space
    found, rolled = [], np.zeros(len(codes), np.uint32)
    for order in range(1, ORDERS[-1] + 1):
        if len(codes) < order:
            break
        rolled = rolled[:len(codes) - order + 1] * np.uint32(0x01000193) + codes[order - 1:]
        if order in ORDERS:
            found.append((rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each bucket (zero: not used) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Chance from 0 to 1 that the text is toxic; null and empty texts score the intercept alone."""
        found = buckets(text or "")
        used = np.unique(found[self.weights[found] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.weights[used].sum(), -30, 30))))


def class_counts(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts per class (clean, toxic), and per class and bucket the texts that hold it."""
    def count(batches):
        texts, held = np.zeros(2, np.int64), np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                texts[toxic] += 1
                held[toxic, np.unique(buckets(text))] += 1
        yield pd.DataFrame({"texts": [texts.tobytes()], "held": [held.tobytes()]})

    ship_library(sample.sparkSession)
    parts = sample.coalesce(8).mapInPandas(count, "texts binary, held binary").collect()  # eight rows of a fixed size
    texts = sum(np.frombuffer(p["texts"], np.int64) for p in parts)
    held = sum(np.frombuffer(p["held"], np.int32).astype(np.int64) for p in parts).reshape(2, -1)
    return texts, held


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int,
                 penalty: float = 1e-3, steps: int = 400, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge-penalised logistic regression by adaptive gradient steps.

    Classes weigh the same in total, so the rarer one isn't ignored.
    """
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    weights, intercept, seen, seen_0 = np.zeros(width), 0.0, np.full(width, 1e-8), 1e-8
    for _ in range(steps):
        logits = intercept + np.bincount(rows, values * weights[columns], len(labels))
        error = share * (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels)
        slope = np.bincount(columns, values * error[rows], width) + penalty * weights / width
        seen += slope ** 2
        seen_0 += error.sum() ** 2
        weights -= rate * slope / np.sqrt(seen)
        intercept -= rate * error.sum() / np.sqrt(seen_0)
    return weights, intercept


def hash_limit(hashes: DataFrame, max_texts: int) -> int:
    """Texts whose hash is below this, modulo a million, are about ``max_texts`` different ones at most."""
    return int(min(1.0, max_texts / max(hashes.distinct().count(), 1)) * 1_000_000)


def below(text_hash: Column, limit: int) -> Column:
    return F.pmod(text_hash, F.lit(1_000_000)) < limit


def labelled_texts(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000) -> DataFrame:
    """``text`` and ``toxic`` of about ``max_texts`` different texts at most, for documents with a label by ``doc_id``.

    Labels meet hashes of the texts; only the texts that are chosen leave their place.
    """
    hashed = docs.where(F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("hash"))
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    labelled = stored(hashed.select("doc_id", "hash").join(usable, "doc_id"), "labelled-hashes")
    limit = hash_limit(labelled.select("hash"), max_texts)
    one_each = labelled.where(below(F.col("hash"), limit)).groupBy("hash", "toxic").agg(F.min("doc_id").alias("doc_id"))
    return hashed.join(F.broadcast(stored(one_each, "chosen-texts")), ["doc_id", "hash"]).select("text", "toxic")


def train_toxicity(labelled: DataFrame, max_texts: int | None = 20_000, features: int = 4096) -> ToxicityModel:
    """A model from rows of ``text`` and ``toxic`` (0 or 1).

    At most about ``max_texts`` different texts are learnt from, chosen by a
    hash of the text, or all of them if it is None; copies count once, rows with
    a null in either column are left out. Without rows of both classes every
    text scores 0.5.
    """
    usable = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where(
        F.col("text").isNotNull() & F.col("toxic").isin(0, 1))
    if max_texts is not None:
        usable = usable.where(below(F.xxhash64("text"), hash_limit(usable.select(F.xxhash64("text")), max_texts)))
    chosen = stored(usable.distinct(), "toxicity-sample")
    texts, held = class_counts(chosen)
    if not texts.all():
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    clean, toxic = (held + 0.5) / (texts[:, None] + 1.0)
    ratio = np.log(toxic / clean)
    told = (toxic - clean) * ratio
    told[held.sum(0) < 3] = 0
    used = np.sort(np.argsort(-told, kind="stable")[:features]).astype(np.uint32)
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[used] = np.arange(len(used))

    def hold(rows: list[str | None]):
        return [[np.unique(found[found >= 0]).astype(np.int32).tobytes() for found in (place[buckets(t)] for t in rows)]]

    found = add_text_columns(chosen, [("used", T.BinaryType())], hold, keep=("toxic",)).collect()  # a bounded sample
    labels = np.array([r["toxic"] for r in found])
    columns = [np.frombuffer(r["used"], np.int32) for r in found]
    rows = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
    columns = np.concatenate(columns)
    weights, intercept = fit_logistic(rows, columns, ratio[used][columns], labels, len(used))
    scaled = np.zeros(1 << BUCKET_BITS, np.float32)
    scaled[used] = weights * ratio[used]
    return ToxicityModel(scaled, float(intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, keep=("doc_id",), text_col: str = "text") -> DataFrame:
    """``keep`` columns, ``score`` and ``predicted`` (1 from ``threshold`` on) of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    def compute(texts):
        return [[shared.value.score(t) for t in texts]]

    scored = add_text_columns(docs, [("score", T.DoubleType())], compute, keep, text_col)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
