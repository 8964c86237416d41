"""Benchmark items that leaked into documents, found with a few edits allowed.

An item with an error budget is split into one piece more than the budget, so
at least one piece of any copy within the budget is unharmed. Documents are
searched for all pieces at once, and the surroundings of each hit are compared
with the whole item by bit-parallel edit distance.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.batches import add_text_columns

ITEM_BLOCK_CHARS = 8_000_000
FOUND = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("distance", T.IntegerType()),
                                  T.StructField("budget", T.IntegerType())]))


def plain(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def edit_distance_inside(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text``, all of the item's rows in one number's bits."""
    size = len(item)
    rows, last = (1 << size) - 1, 1 << size - 1
    places: dict[str, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    up, down, distance, least = rows, 0, size, size
    for letter in text:
        equal = places.get(letter, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right = down | ~(diagonal | up) & rows
        left = up & diagonal
        distance += bool(right & last) - bool(left & last)
        right, left = right << 1 & rows, left << 1 & rows  # a match may start anywhere, so row 0 stays zero
        up = left | ~(diagonal | right) & rows
        down = right & diagonal
        least = min(least, distance)
    return least


class ItemSearch:
    """Finds a block of items in texts."""

    def __init__(self, items: tuple[tuple[int, str], ...], error_rate: float):
        import ahocorasick

        self.items = [(item_id, text, int(error_rate * len(text))) for item_id, text in items]
        self.pieces = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((number, end))
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """Items in ``text``: their id, fewest edits and budget."""
        if not self.items:
            return []
        text, found, seen = plain(text), {}, {}
        for at, where in self.pieces.iter(text):
            for number, end in where:
                item_id, item, budget = self.items[number]
                start = at + 1 - end
                if found.get(number) == 0 or start in seen.setdefault(number, set()):
                    continue
                seen[number].add(start)
                if start >= 0 and text.startswith(item, start):
                    distance = 0
                else:
                    distance = edit_distance_inside(item, text[max(0, start - budget):start + len(item) + budget])
                if distance <= budget:
                    found[number] = min(distance, found.get(number, distance))
        return [(self.items[n][0], distance, self.items[n][2]) for n, distance in sorted(found.items())]


@lru_cache(maxsize=1)
def search(items: tuple[tuple[int, str], ...], error_rate: float) -> ItemSearch:
    return ItemSearch(items, error_rate)


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, keep=("doc_id",), text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``keep`` columns, ``item_id``, ``distance`` and ``budget``.

    Case and white space don't count as edits; the budget is ``error_rate`` of
    the item's characters. Items without text can't be found; items equal in
    id and text count once. A large benchmark is searched in blocks of a fixed
    size, each against all documents. Null and empty texts hold no item.
    """
    items = benchmark.select("item_id", "text").where(F.trim("text") != "").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = chars // ITEM_BLOCK_CHARS + 1
    blocks = []
    for number in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number).collect()
        block = tuple(sorted((r["item_id"], p) for r in rows if (p := plain(r["text"]))))
        shared = docs.sparkSession.sparkContext.broadcast(block)
        found = add_text_columns(docs, [("_found", FOUND)], lambda texts, b=shared: [
            [[dict(zip(("item_id", "distance", "budget"), f)) for f in search(b.value, error_rate).find(t)] for t in texts]],
            keep, text_col)
        blocks.append(found.where(F.size("_found") > 0).select(*keep, F.inline("_found")))
    together = blocks[0]
    for block in blocks[1:]:
        together = together.union(block)
    return together
