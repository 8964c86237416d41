"""Counting byte-pair tokens without making them.

The text is cut into the tokenizer's pre-tokens. In each, the adjacent pair of
lowest merge rank is merged again and again, found through a heap over a
linked list of symbols; the count is the number of bytes less the merges.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.batches import add_text_columns

# The pre-token pattern of byte-level vocabularies.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_LENGTH, CACHED_TOKENS = 48, 1_500_000
FIELDS = [("n_bytes", T.LongType()), ("n_tokens", T.LongType())]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PairMerger(dict):
    """Token counts by pre-token, each worked out when first asked for."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        ids = vocabulary["model"]["vocab"]
        self.first = [ids[letter] for letter in byte_letters()]
        self.ranks = [{} for _ in range(max(ids.values()) + 1)]  # by left symbol, then by right symbol
        self.merged = []
        for rank, pair in enumerate(vocabulary["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left]][ids[right]] = rank
            self.merged.append(ids[left + right])
        specials = sorted((t["content"] for t in vocabulary["added_tokens"]), key=len, reverse=True)
        self.specials = regex.compile("|".join(map(regex.escape, specials))) if specials else None
        self.pieces = regex.compile(PRE_TOKENS).findall

    def __missing__(self, piece: str) -> int:
        count = self.merge(piece.encode())
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_TOKENS:
                self.clear()
            self[piece] = count
        return count

    def merge(self, data: bytes) -> int:
        """Symbols left of ``data`` after all merges."""
        ranks, merged = self.ranks, self.merged
        symbols = [self.first[b] for b in data]
        count = end = len(symbols)
        bits = end.bit_length()
        pair = [ranks[a].get(b, -1) for a, b in zip(symbols, symbols[1:])]  # rank of each symbol with the next
        heap = [rank << bits | at for at, rank in enumerate(pair) if rank >= 0]
        if not heap:
            return count
        heapq.heapify(heap)
        pair.append(-1)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            best = heapq.heappop(heap)
            at, rank = best & (1 << bits) - 1, best >> bits
            if pair[at] != rank:
                continue  # one side was merged since
            right = after[at]
            symbol = symbols[at] = merged[rank]
            pair[right] = pair[at] = -1
            count -= 1
            after[at] = beyond = after[right]
            if beyond < end:
                before[beyond] = at
                pair[at] = rank = ranks[symbol].get(symbols[beyond], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank << bits | at)
            left = before[at]
            if left >= 0:
                pair[left] = rank = ranks[symbols[left]].get(symbol, -1)
                if rank >= 0:
                    heapq.heappush(heap, rank << bits | left)
        return count

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special token's string counts as that one token."""
        parts = self.specials.split(text) if self.specials else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces(part))) for part in parts)


@lru_cache(maxsize=2)
def merger(vocabulary_json: str) -> PairMerger:
    """One merger per Python worker, so that its counts serve all later tasks."""
    return PairMerger(json.loads(vocabulary_json))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, keep=("doc_id",), text_col: str = "text") -> DataFrame:
    """``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every whole text.

    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON form, read where
    the job starts. Null and empty texts count zero. Repeated rows stay.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts):
        count = merger(vocabulary.value).count
        return [len(t.encode()) if t else 0 for t in texts], [count(t) if t else 0 for t in texts]

    return add_text_columns(docs, FIELDS, compute, keep, text_col).withColumn("over_limit", F.col("n_tokens") > limit)
