"""Fuzzy removal of lines that repeat across a corpus.

A line is the set of its character shingles, one from every character on.
MinHash values bring similar lines together, exact Jaccard similarity decides
which are linked, and of each component of linked lines the first stays. NumPy
hashes the shingles; joins, groups and components are Spark's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.components import connected_components
from loanbook.llm.shipping import ship_library
from loanbook.llm.stored import stored

SHINGLE_CHARS = 10
# Two lines of similarity 0.8 have all values of one band in common in 99.3 % of cases, two of similarity 0.1 in 0.7 %.
BANDS, VALUES = 7, 3
SMALL_BAND = 64  # up to so many lines are compared with each other; more meet through their rarest shingles
BLANKS = " \t\r\f\v"
SLICE_ROWS = 64
LAST = np.uint64(2**64 - 1)
FACTORS = np.random.default_rng(20).integers(0, 2**64, 4 + BANDS * VALUES, dtype=np.uint64) | np.uint64(1)  # odd, so no bit is lost


def plain(line: str) -> str:
    """A line as it is compared: in lower case, without outer white space."""
    return line.lower().strip(BLANKS)


def window_hashes(text: str) -> np.ndarray:
    """Hash of the ``SHINGLE_CHARS`` characters from every character on; a last character has none if fewer follow."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    one = (codes + FACTORS[0]) * FACTORS[1]
    one ^= one >> np.uint64(29)
    two = one[:-1] * FACTORS[2] + one[1:]
    four = two[:-2] * FACTORS[3] + two[2:]
    eight = four[:-4] * FACTORS[2] + four[4:]
    ten = eight[:-2] * FACTORS[3] + two[8:]
    ten ^= ten >> np.uint64(32)
    ten *= FACTORS[1]
    return ten ^ (ten >> np.uint64(29))


def band_keys(lines: Sequence[str]) -> np.ndarray:
    """A row of ``BANDS`` keys for each line, which has ``SHINGLE_CHARS`` characters at least.

    A key stands for the line's least shingles in ``VALUES`` different orders.
    """
    ends = np.cumsum([len(line) for line in lines])
    hashes = np.append(window_hashes("".join(lines)), np.zeros(SHINGLE_CHARS - 1, dtype=np.uint64))
    across = (ends[:, None] - np.arange(1, SHINGLE_CHARS)).ravel()  # windows that reach into the next line
    starts, keys = np.append(0, ends[:-1]), np.empty((len(lines), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(lines), band, dtype=np.uint64)
        for factor in FACTORS[4 + band * VALUES:4 + (band + 1) * VALUES]:
            ranks = (hashes ^ factor) * factor
            ranks[across] = LAST
            key = (key ^ np.minimum.reduceat(ranks, starts)) * FACTORS[1]
            key ^= key >> np.uint64(31)
        keys[:, band] = key
    return keys.view(np.int64)


def shingle_sets(lines: Sequence[str]) -> list[np.ndarray]:
    """Sorted different hashes of each line's windows, from one pass over all the lines."""
    hashes, start, sets = window_hashes("".join(lines)), 0, []
    for line in lines:
        own = hashes[start:start + len(line) - SHINGLE_CHARS + 1]  # without windows that reach into the next line
        own.sort()
        sets.append(own[np.append(True, own[1:] != own[:-1])])
        start += len(line)
    return sets


def shingles(line: str) -> np.ndarray:
    """Sorted different hashes of a line's windows."""
    return shingle_sets([line])[0]


def similarity_of(left: np.ndarray, right: np.ndarray) -> float:
    """Jaccard similarity of two sets of shingles."""
    both = np.concatenate((left, right))
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared / (len(both) - shared)


def map_slices(rows: DataFrame, compute: Callable[[pa.RecordBatch], dict], schema: T.StructType) -> DataFrame:
    """What ``compute`` makes of a few rows at a time."""
    ship_library(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                yield pa.RecordBatch.from_pydict(compute(batch.slice(start, SLICE_ROWS)))

    return rows.mapInArrow(run, schema)


def signed_lines(docs: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``line_no``, a hash that names the line's ``content``, and, from ``min_chars`` characters on, its text and ``bands``."""
    source = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    least = max(min_chars, SHINGLE_CHARS)

    def sign(batch: pa.RecordBatch) -> dict:
        split = [[plain(line) for line in text.split("\n")] for text in batch.column(1).to_pylist()]
        lines = [line for doc in split for line in doc]
        content = [xxhash.xxh64_intdigest(line.encode(errors="surrogatepass"), seed=42) for line in lines]
        long = np.array([len(line) >= least for line in lines])
        bands = band_keys([line for line in lines if len(line) >= least]).ravel() if long.any() else np.zeros(0, dtype=np.int64)
        offsets = pa.array(np.append(0, np.cumsum(long * BANDS)).astype(np.int32))
        sizes = [len(doc) for doc in split]
        return {"doc": batch.column(0).take(pa.array(np.repeat(np.arange(len(split)), sizes))),
                "line_no": pa.array(np.concatenate([np.arange(size, dtype=np.int32) for size in sizes])),
                "content": pa.array(np.array(content, dtype=np.uint64).view(np.int64)),
                "line": pa.array([line if len(line) >= least else None for line in lines], pa.string()),
                "bands": pa.ListArray.from_arrays(offsets, pa.array(bands))}

    return map_slices(source, sign, T.StructType([source.schema["doc"], T.StructField("line_no", T.IntegerType()), T.StructField("content", T.LongType()),
                                                  T.StructField("line", T.StringType()), T.StructField("bands", T.ArrayType(T.LongType()))]))


def shared_bands(distinct: DataFrame) -> DataFrame:
    """``content``, ``band`` and the band's ``first`` content, for bands of several contents.

    Which content is first differs from band to band, so that bands link more of each other's contents.
    The keys are shuffled once, for both the groups and the join.
    """
    keys = distinct.select("content", F.explode("bands").alias("band")).repartition("band")
    place = F.col("content").bitwiseXOR(F.col("band"))
    several = keys.groupBy("band").agg(F.min(place).alias("first"), F.count("*").alias("contents")).where("contents > 1")
    return keys.join(several, "band").select("content", "band", F.col("first").bitwiseXOR(F.col("band")).alias("first"), "contents")


def pairs_of(rows: DataFrame, left: str, right: str) -> DataFrame:
    """Different pairs ``a`` < ``b``."""
    return rows.where(F.col(left) != F.col(right)).select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b")).distinct()


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose lines are similar."""
    sides = [texts.select(F.col("content").alias(side), F.col("line").alias(f"{side}_line")) for side in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "a_line", "b_line")

    def compare(batch: pa.RecordBatch) -> dict:
        left, right, *lines = (column.to_pylist() for column in batch.columns)
        texts_of = dict(zip(left + right, lines[0] + lines[1]))
        sets = dict(zip(texts_of, shingle_sets(list(texts_of.values()))))
        alike = [similarity_of(sets[a], sets[b]) >= similarity for a, b in zip(left, right)]
        return {name: batch.column(i).filter(pa.array(alike)) for i, name in enumerate("ab")}

    return map_slices(both, compare, pairs.schema)


def unsettled(bands: DataFrame, groups: DataFrame) -> DataFrame:
    """``content``, ``component``, ``band`` and its ``contents`` for bands of three or more that ``groups`` leaves in several components.

    In a band of two, both have been compared.
    """
    keys = (bands.where("contents > 2").join(groups, F.col("content") == F.col("node"), "left")
            .select("content", F.coalesce("component", "content").alias("component"), "band", "contents"))
    several = keys.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    return keys.join(several.select("band"), "band").select(*keys.columns)


def pairs_within(small: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of different components in the same band, for bands of ``SMALL_BAND`` contents at most."""
    left, right = (small.select("band", *[F.col(c).alias(f"{side}_{c}") for c in ("content", "component")]) for side in "ab")
    return pairs_of(left.join(right, "band").where("a_content < b_content and a_component <> b_component"), "a_content", "b_content")


def exploded_shingles(texts: DataFrame) -> DataFrame:
    """``content``, ``component``, ``size`` and ``shingle`` for each different shingle of every line."""
    def explode(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch.column(2).to_pylist())
        sizes = [len(found) for found in sets]
        rows = pa.array(np.repeat(np.arange(len(sets)), sizes))
        return {"content": batch.column(0).take(rows), "component": batch.column(1).take(rows),
                "size": pa.array(np.repeat(np.array(sizes, dtype=np.int32), sizes)), "shingle": pa.array(np.concatenate(sets).view(np.int64))}

    fields = [("content", T.LongType()), ("component", T.LongType()), ("size", T.IntegerType()), ("shingle", T.LongType())]
    return map_slices(texts.select("content", "component", "line"), explode, T.StructType([T.StructField(*field) for field in fields]))


def first_shingles(members: DataFrame, similarity: float) -> DataFrame:
    """``content``, ``component``, ``size``, ``shingle`` and how many are ``behind`` it, for the shingles by which similar lines must meet.

    Each set's shingles are ranked, those that the fewest lines share first. Of
    two similar sets, the first shingle that both have leaves enough others
    behind it in each; so it is among the first of the smaller set, and a little
    later at most in the larger one. Lines that share a long common part but are
    not similar fill these first places with shingles of their own, and never
    meet.
    """
    each = stored(exploded_shingles(members), "shingles")
    shared = each.groupBy("shingle").agg(F.count("*").alias("lines"), F.min("component").alias("least"), F.max("component").alias("most"))
    lists = each.join(shared, "shingle").groupBy("content", "component", "size").agg(
        F.sort_array(F.collect_list(F.struct("lines", "shingle", (F.col("least") != F.col("most")).alias("across")))).alias("ranked"))
    placed = lists.select("content", "component", "size", F.posexplode("ranked").alias("place", "found")).where("found.across")
    left_behind = F.col("size") - F.col("place")
    # With the least fitting size of the other set, similarity times the size is shared.
    return stored(placed.where(left_behind >= F.col("size") * similarity - 1e-6).select(
        "content", "component", "size", "found.shingle", left_behind.alias("behind")), "first-shingles")


def can_be_similar(similarity: float) -> Column:
    """Whether lines ``a`` and ``b`` of different components have enough shingles behind one that both have."""
    needed = (F.col("a_size") + F.col("b_size")) * (similarity / (1 + similarity)) - 1e-6
    return (F.least("a_behind", "b_behind") >= needed) & (F.col("a_component") != F.col("b_component"))


def side_of(first: DataFrame, side: str) -> DataFrame:
    return first.select("shingle", *[F.col(c).alias(f"{side}_{c}") for c in ("content", "component", "size", "behind")])


def pairs_sharing(first: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a``, ``b`` of different components that can be similar, from their first shingles."""
    # With equal sizes n, 2 s / (1 + s) times n shingles are shared.
    smaller = side_of(first, "a").where(F.col("a_behind") >= F.col("a_size") * (2 * similarity / (1 + similarity)) - 1e-6)
    larger = side_of(first, "b")
    able = (F.col("a_size") <= F.col("b_size")) & can_be_similar(similarity)
    return pairs_of(smaller.join(larger, (smaller["shingle"] == larger["shingle"]) & able), "a_content", "b_content")


def pairs_across(members: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a``, ``b`` of different components that can be similar, from ``content``, ``component`` and ``line``."""
    return pairs_sharing(first_shingles(members, similarity), similarity)


def pairs_with_leaders(first: DataFrame, similarity: float) -> DataFrame:
    """Each shingle's lines, paired with the one that has the fewest rarer shingles, so the fewest changes of its own."""
    columns = ["content", "component", "size", "behind"]
    order = F.struct(F.col("size") - F.col("behind"), F.xxhash64("content", "shingle"))
    leaders = first.groupBy("shingle").agg(F.min_by(F.struct(*columns), order).alias("b")).select(
        "shingle", *[F.col(f"b.{c}").alias(f"b_{c}") for c in columns])
    return pairs_of(side_of(first, "a").join(leaders, "shingle").where(can_be_similar(similarity)), "a_content", "b_content")


def renamed(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with the component that ``merged`` gives their ``component``."""
    new = merged.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return rows.join(new, "component", "left").withColumn("component", F.coalesce("joined", "component")).select(*rows.columns)


def links_across(members: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs ``a``, ``b`` that join all components with similar lines, from ``content``, ``component`` and ``line``.

    In a large group of near copies, most lines are similar to those with the
    fewest changes. Comparing them with these leaders takes work in proportion
    to the lines and joins most components; then all pairs of lines whose
    components still differ are compared.
    """
    first = first_shingles(members, similarity)
    led = stored(similar_pairs(pairs_with_leaders(first, similarity), members, similarity), "led-links")
    names = members.select("content", "component")
    ends = led.join(names.toDF("a", "a_component"), "a").join(names.toDF("b", "b_component"), "b").select("a_component", "b_component")
    rest = pairs_sharing(stored(renamed(first, connected_components(ends)), "open-shingles"), similarity)
    return led.union(similar_pairs(stored(rest, "open-pairs"), members, similarity))


def line_groups(docs: DataFrame, similarity: float = 0.8, min_chars: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every line of every text: ``id_col``, ``line_no``, ``component_id`` and ``kept``.

    Lines are numbered from 0 within their text; case and outer white space
    don't count. Lines of ``min_chars`` characters or more are grouped by
    similarity, shorter ones only if they are equal, as one character can
    change what they say. Of each component the line with the least id and
    number is kept. Blank lines part paragraphs, so all of them are kept. Null
    texts have no row. Rows that share an id count as one document.
    """
    lines = stored(signed_lines(docs, min_chars, id_col, text_col), "lines")
    distinct = lines.where("line is not null").select("content", "bands").dropDuplicates(["content"])
    bands = stored(shared_bands(distinct), "line-bands")
    meeting = stored(bands.select("content").distinct(), "meeting-lines")  # its size tells whether it can be sent to the texts
    texts = stored(lines.select("content", "line").join(meeting, "content", "left_semi").dropDuplicates(["content"]), "line-texts")
    groups = connected_components(similar_pairs(pairs_of(bands, "content", "first"), texts, similarity))
    open_bands = stored(unsettled(bands, groups), "unsettled-bands")
    if not open_bands.isEmpty():
        large = stored(open_bands.where(F.col("contents") > SMALL_BAND).select("content", "component").distinct(), "lines-of-large-bands")
        pairs = pairs_within(open_bands.where(F.col("contents") <= SMALL_BAND))
        across = similar_pairs(stored(pairs, "near-pairs"), texts, similarity)
        if not large.isEmpty():
            across = across.union(links_across(stored(large.join(texts, "content"), "members"), similarity))
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(across))
    named = (lines.select("doc", "line_no", "content").join(groups, F.col("content") == F.col("node"), "left")
             .select("doc", "line_no", F.coalesce("component", "content").alias("component_id")))
    first = named.groupBy("component_id").agg(F.min(F.struct("doc", "line_no")).alias("first"))
    return named.join(first, "component_id").select(
        F.col("doc").alias(id_col), "line_no", "component_id",
        (F.struct("doc", "line_no").eqNullSafe(F.col("first")) | (F.col("component_id") == F.xxhash64(F.lit("")))).alias("kept"))


def without_lines(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``groups`` doesn't keep, and without documents that have no other line."""
    gone = groups.where(~F.col("kept")).groupBy(F.col(id_col).alias("_doc")).agg(F.collect_set("line_no").alias("_gone"))
    numbered = F.transform(F.split(text_col, "\n"), lambda line, at: F.when(~F.array_contains("_gone", at), line))
    left = F.array_join(F.array_compact(numbered), "\n")
    joined = docs.join(gone, docs[id_col].eqNullSafe(gone["_doc"]), "left")
    return (joined.withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(left))
            .where(F.col("_gone").isNull() | (F.trim(F.col(text_col), F.lit(" \t\r\n\f\v")) != "")).select(*docs.columns))
