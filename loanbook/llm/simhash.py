"""Near-duplicate documents by SimHash, compared exactly tile by tile.

Equal fingerprints count once. The rest are laid out in tiles by how many bits
are set in each quarter of the fingerprint. Two fingerprints can only lie
within the radius if these counts differ by no more than it, so all other
pairs of tiles are skipped, and those left are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.batches import add_text_columns
from loanbook.llm.components import connected_components
from loanbook.llm.shipping import ship_library
from loanbook.llm.stored import stored

QUARTERS, QUARTER_BITS = 4, 16
TILE_ROWS = 1024
LANE_BLOCKS = 16


def fingerprint(text: str | None, words_in_shingle: int = 3) -> int:
    """Bits set in more than half of the hashes of a text's word shingles; zero without words.

    Words lie between ASCII white space, A to Z in lower case. A text of fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends.tolist()[min(words_in_shingle, len(words)) - 1:])],
                      "<u8")
    set_in = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes)).view("<u8")[0])


def fingerprints(docs: DataFrame, words_in_shingle: int = 3, keep=("doc_id",), text_col: str = "text") -> DataFrame:
    """``keep`` columns and the ``fingerprint`` of every whole text, as a signed 64-bit number."""
    def compute(texts):
        return [np.array([fingerprint(t, words_in_shingle) for t in texts], np.uint64).view(np.int64)]

    return add_text_columns(docs, [("fingerprint", T.LongType())], compute, keep, text_col)


def tile_of(fingerprint: Column) -> Column:
    """The bit counts of the fingerprint's quarters, as one number."""
    mask = F.lit((1 << QUARTER_BITS) - 1).cast("long")
    total = F.lit(0)
    for quarter in range(QUARTERS):
        total = total * (QUARTER_BITS + 1) + F.bit_count(F.shiftrightunsigned(fingerprint, quarter * QUARTER_BITS).bitwiseAND(mask))
    return total.cast("int")


def lane_of(block: str) -> Column:
    return F.floor(F.col(block) / LANE_BLOCKS)


def tile_steps(radius: int) -> list[tuple[int, ...]]:
    """Differences of bit counts that add up to the radius at most; of each and its reverse only one."""
    steps = product(range(-radius, radius + 1), repeat=QUARTERS)
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]


def neighbours(tile: Column, radius: int) -> Column:
    """The tiles that ``tile`` must be compared with, itself among them."""
    side = QUARTER_BITS + 1
    counts = [F.pmod(F.floor(tile / side ** (QUARTERS - 1 - q)), F.lit(side)) for q in range(QUARTERS)]
    options = []
    for step in tile_steps(radius):
        inside, to = F.lit(True), tile
        for q, change in enumerate(step):
            if change:
                inside = inside & (counts[q] + change).between(0, QUARTER_BITS)
                to = to + change * side ** (QUARTERS - 1 - q)
        options.append(F.when(inside, to))
    return F.array_compact(F.array(*options)).cast("array<int>")


def pairs_within(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of two tiles' fingerprints that differ in ``radius`` bits at most."""
    for start in range(0, len(left), 256):
        part = left[start:start + 256]
        i, j = np.nonzero(np.bitwise_count((part[:, None] ^ right[None, :]).view(np.uint64)) <= radius)
        yield part[i], right[j]


def linked_fingerprints(distinct: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints within ``radius`` bits, from a stored table of distinct ones."""
    placed = distinct.withColumn("tile", tile_of(F.col("fingerprint")))
    sizes = placed.groupBy("tile").agg(F.ceil(F.count("*") / F.lit(tile_rows)).alias("blocks"))  # 17 ** 4 rows at most
    blocks = (placed.join(sizes, "tile").withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
              .groupBy("tile", "block").agg(F.collect_list("fingerprint").alias("members")))
    blocks = stored(blocks, "tiles")
    # A full tile's blocks are dealt over lanes, so that no task compares them all.
    lanes = blocks.groupBy(F.col("tile").alias("other")).agg(F.max(lane_of("block")).alias("last"))  # 17 ** 4 rows at most
    left = (blocks.select(F.explode(neighbours(F.col("tile"), radius)).alias("other"), "tile", "block", F.col("members").alias("left"))
            .join(F.broadcast(lanes), "other").withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), "last"))))
    right = blocks.select(F.col("tile").alias("other"), lane_of("block").alias("lane"), F.col("block").alias("other_block"),
                          F.col("members").alias("right"))
    pairs = left.join(right, ["other", "lane"]).where("tile <> other or block <= other_block").select("left", "right")
    ship_library(distinct.sparkSession)

    def compare(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                sides = [batch.column(k)[row].values.to_numpy() for k in (0, 1)]
                found = list(pairs_within(*sides, radius))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[k] for f in found])) for k in (0, 1)], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long").where("a <> b")


def near_duplicates(docs: DataFrame, radius: int = 2, words_in_shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in ``radius`` bits at
    most; a component is all that links reach, named by its least id. Texts
    without words share the fingerprint zero and so one component. Repeated
    rows stay; a row without an id has its component's name too.
    """
    marked = stored(fingerprints(docs, words_in_shingle, (id_col,), text_col), "fingerprints")
    least = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(least.select("fingerprint"), radius))
    grouped = least.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
