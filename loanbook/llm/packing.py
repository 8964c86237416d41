"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut where a full sequence ends, so only the rest of each
document has to share one. How the rests go together is decided on the
histogram of their lengths alone, longest first, each into the sequence that
is shortest so far; as equal lengths are alike, whole groups of sequences are
filled at once. Rests then find their place by their rank among equal lengths.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.batches import add_text_columns
from loanbook.llm.token_counts import byte_letters

CACHED_LENGTH, CACHED_CHUNKS = 40, 400_000  # so many chunks, and as many of their parts, are kept in each Python worker
# Chunks of these characters are split into contractions, words, single digits and runs of other characters.
PLAIN = re.compile("[!-~ß-öø-ÿ]+")
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
BYTE_LETTERS = dict(enumerate(byte_letters()))

PIECES = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                                   T.StructField("ids_crc32", T.LongType())]))
SLOTS = "length long, first_rank long, last_rank long, first_sequence long, offset long"


class Remembered(dict):
    """What ``compute`` makes of each key, worked out when first asked for; long keys aren't kept."""

    def __init__(self, compute: Callable[[str | bytes], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str | bytes) -> bytes:
        value = self.compute(key)
        if len(key) <= CACHED_LENGTH:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[key] = value
        return value


class ChunkEncoder:
    """Token ids of texts, by way of the ids of their chunks between white space.

    For byte-level tokenizers that ignore case and drop white space, so no token
    spans two chunks, and that split chunks as ``PARTS`` does. Parts recur more
    often than chunks, so the tokenizer's model merges each part once. Chunks
    with other characters go through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        self.specials = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known, self.parts = Remembered(self.encode_chunk), Remembered(self.encode_part)

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def encode_part(self, part: str) -> bytes:
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.merge(letters)]).tobytes()

    def encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode().lower()
        return b"".join(map(self.parts.__getitem__, PARTS.findall(text))) if PLAIN.fullmatch(text) else self.encode(chunk.decode())

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        lower = [text.encode().lower() for text in texts]  # the tokenizer ignores case, but not in special tokens
        return [self.encode(text) if any(s in data for s in self.specials) else b"".join(map(self.known.__getitem__, data.split()))
                for text, data in zip(texts, lower, strict=True)]


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder per Python worker, so that its chunks serve all later tasks."""
    return ChunkEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, keep=("doc_id",), text_col="text") -> DataFrame:
    """One row per piece: ``keep`` columns, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``.

    A document is its ids and then ``end_id``; null and empty texts are the
    end alone. Every piece but a document's last is ``capacity`` ids long.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end, step = np.uint32(end_id).tobytes(), 4 * capacity

    def compute(texts):
        ids = [data + end for data in encoder(vocabulary.value).encode_all([t or "" for t in texts])]
        return ([[{"start": at // 4, "length": len(data[at:at + step]) // 4, "ids_crc32": zlib.crc32(data[at:at + step])}
                  for at in range(0, len(data), step)] for data in ids], [len(data) // 4 for data in ids])

    cut = add_text_columns(docs, [("_pieces", PIECES), ("doc_tokens", T.LongType())], compute, keep, text_col)
    return cut.select(*[c for c in keep if c not in ("doc_tokens",)], F.explode("_pieces").alias("_piece"), "doc_tokens").select(
        *[c for c in keep if c != "doc_tokens"], "_piece.*", "doc_tokens")


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces of each length go: rows of ``SLOTS``.

    Sequences filled alike form one pattern with a count. The longest length
    left goes to the pattern that is shortest so far and has room; without
    one, new sequences each take as many pieces of the length as fit. There
    are at most a few patterns per length, however many pieces there are.
    """
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    room = 0  # no pattern has more
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while room and not by_room[room]:
                room -= 1
            if room >= length:
                count, inside = by_room[room].pop()
                filled = min(count, left)
                if count > filled:
                    by_room[room].append((count - filled, inside))
                by_room[room - length].append((filled, (*inside, length)))
                left -= filled
            else:
                each = min(capacity // length, left)
                opened = left // each
                by_room[capacity - each * length].append((opened, (length,) * each))
                room = max(room, capacity - each * length)
                left -= opened * each
    slots, ranks, sequence = [], defaultdict(int), 0
    for patterns in by_room.values():
        for count, inside in patterns:
            offset = 0
            for length in inside:
                slots.append((length, ranks[length], ranks[length] + count - 1, sequence, offset))
                ranks[length] += count
                offset += length
            sequence += count
    return slots


def rank_equal_lengths(pieces: DataFrame, order: list[str], parts: int) -> DataFrame:
    """``rank`` of each piece among those of its length, from 0 without gaps.

    Ranks are given within hashed parts of a length and moved up by the sizes
    of the parts before, so that a very common length isn't ranked in one task.
    """
    spread = pieces.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = spread.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1
    return (spread.withColumn("_local", local).join(starts, ["length", "_part"])
            .withColumn("rank", F.col("_before") + F.col("_local")).drop("_part", "_local", "_before"))


def pack_pieces(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """``pieces`` (with ``length``) and each one's ``sequence_id`` and gapless ``offset`` there.

    ``order`` names columns that tell pieces apart; among rows equal in them
    any order serves, as they are alike. ``pieces`` is read twice and should
    be a stored table. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    slots = spark.createDataFrame(plan_sequences(histogram, capacity), SLOTS)
    parts = max(8, sum(histogram.values()) // 500_000)
    ranked = rank_equal_lengths(pieces, order, parts).alias("p")
    placed = ranked.join(F.broadcast(slots).alias("s"), (F.col("p.length") == F.col("s.length"))
                         & F.col("p.rank").between(F.col("s.first_rank"), F.col("s.last_rank")))
    return placed.select(*[F.col(f"p.{c}") for c in pieces.columns],
                         (F.col("s.first_sequence") + F.col("p.rank") - F.col("s.first_rank")).alias("sequence_id"),
                         F.col("s.offset").alias("offset"))
