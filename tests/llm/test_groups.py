"""Operators across rows: near-duplicates, line groups, packing, reply trees and the pipeline."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from loanbook.llm import chat, components, jobs, lines, packing, simhash
from tests.llm.test_texts import ODD, by_id, documents


def groups_by_hand(nodes, links):
    """The least node that each node reaches."""
    name = {n: n for n in nodes}
    while True:
        moved = False
        for a, b in links:
            least = min(name[a], name[b])
            moved |= name[a] != least or name[b] != least
            name[a] = name[b] = least
        if not moved:
            return name


def test_components_of_chains_stars_and_odd_links(spark):
    chance = random.Random(3)
    order = chance.sample(range(300), 300)
    links = [*zip(order[:120], order[1:121]), *((order[150], x) for x in order[151:190]), (5, 5), (order[1], order[0])]
    found = components.connected_components(spark.createDataFrame([*links, (None, 4)], "a long, b long"))
    real = [(a, b) for a, b in links if a != b]
    expected = groups_by_hand({n for link in real for n in link}, real)
    assert {r["node"]: r["component"] for r in found.collect()} == expected
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def fingerprint_by_hand(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_all_pairs(spark):
    chance = random.Random(5)
    base = " ".join(chance.choices("abcdefgh", k=400))
    near = [base[:2 * i] + "z" + base[2 * i + 1:] for i in chance.sample(range(400), 25)]
    texts = [*ODD, base, base, *near, *(" ".join(chance.choices("ijkl", k=9)) for _ in range(40)), "É Word two"]
    found = by_id(simhash.near_duplicates(documents(spark, texts)))
    prints = {i: fingerprint_by_hand(t) for i, t in enumerate(texts)} | {None: fingerprint_by_hand("no id")}
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    ids = [i for i in prints if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = groups_by_hand(ids, links)
    assert {i: found[i]["component_id"] for i in ids} == expected
    assert len(set(expected.values())) < len(ids) - 5


def test_links_of_a_full_tile_dealt_over_lanes(spark):
    chance = random.Random(11)
    same_tile = [sum(1 << 16 * q + b for q in range(4) for b in chance.sample(range(16), 2)) for _ in range(150)]
    prints = sorted({p ^ flip for p in same_tile for flip in (0, 1 << chance.randrange(63))} - {0})
    prints = [p for p in prints if p < 1 << 63]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = simhash.linked_fingerprints(table, 2, tile_rows=4).collect()
    assert {tuple(sorted(r)) for r in found} == {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}


def test_similar_lines_form_groups_and_the_first_stays(spark):
    line = "the committee met on tuesday to talk about the new bridge across the river and its likely cost to the town"
    edited = f"{line.upper()}s"
    other = "a wholly different sentence with enough words to be compared with every other line of this small corpus"
    texts = [*ODD, f"{line}\nshort line\n{other}", f"own words that nobody else has written in any other text so far\n {edited}\nshort line",
             f"{line}\n{other}\n{line}", None]
    docs = documents(spark, texts)
    groups = lines.line_groups(docs)
    start = len(ODD)
    found = {(r["doc_id"], r["line_no"]): r for r in groups.collect() if r["doc_id"] is not None and r["doc_id"] >= start}
    assert {at for at, r in found.items() if r["kept"]} == {(start, 0), (start, 1), (start, 2), (start + 1, 0)}
    assert len({found[at]["component_id"] for at in [(start, 0), (start + 1, 1), (start + 2, 0), (start + 2, 2)]}) == 1
    left = by_id(lines.without_lines(docs, groups))
    assert left[start + 1]["text"] == "own words that nobody else has written in any other text so far"
    assert start + 2 not in left and left[start]["text"] == texts[start]
    assert lines.line_groups(docs.limit(0)).count() == 0


def shingles_by_hand(line):
    return {line[i:i + lines.SHINGLE_CHARS] for i in range(len(line) - lines.SHINGLE_CHARS + 1)}


def jaccard_by_hand(left, right):
    left, right = shingles_by_hand(left), shingles_by_hand(right)
    return len(left & right) / len(left | right)


def test_line_similarity_is_the_jaccard_of_character_shingles():
    for left, right in [("the same line here", "the same line here"), ("a b a b a b a b a b a b a b", "a b a b a b a b"),
                        ("one two three four five six", "one two three four five sax"), ("é😀 x\u2028y z and so on", "é😀 x y z and so on"),
                        ("ab" * 300, "ab" * 200 + "c"), ("".join(map(chr, range(200, 900))), "".join(map(chr, range(230, 950))))]:
        assert lines.similarity_of(lines.shingles(left), lines.shingles(right)) == pytest.approx(jaccard_by_hand(left, right))


def test_shingles_of_many_lines_are_those_of_each_alone():
    texts = ["exactly 10", "a line that says so again, a line that says so again", "é€😀 wide characters count once each", "exactly 10"]
    for text, found in zip(texts, lines.shingle_sets(texts), strict=True):
        assert len(found) == len({text[i:i + 10] for i in range(len(text) - 9)})
        assert found.tolist() == sorted(set(lines.window_hashes(text).tolist()))


def test_bands_depend_on_the_line_alone():
    texts = ["a line of some length that is compared", "x" * 40, "the last line, which ends the text here"]
    together = lines.band_keys(texts)
    assert together.shape == (3, lines.BANDS) and len(set(together.ravel().tolist())) == 3 * lines.BANDS
    assert all((lines.band_keys([text]) == keys).all() for text, keys in zip(texts, together))


def made_up_edits(seed: int, groups: int, copies: int):
    """Lines of made-up words; each group's are copies of one, with one to three of its 40 words changed."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=chance.randint(2, 9)))
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(40)]
        for _ in range(copies):
            edited = list(base)
            for at in chance.sample(range(40), chance.randint(1, 3)):
                edited[at] = word()
            texts.append(" ".join(edited))
    return texts


@pytest.mark.parametrize("small_band", [64, 2])
def test_line_groups_match_comparing_all_pairs(spark, monkeypatch, small_band):
    monkeypatch.setattr(lines, "SMALL_BAND", small_band)  # 2: all larger bands go through their rarest shingles
    texts = made_up_edits(3, 60, 20)
    links = [(i, j) for i in range(len(texts)) for j in range(i + 1, min(i + 20, len(texts))) if jaccard_by_hand(texts[i], texts[j]) >= 0.8]
    expected = groups_by_hand(range(len(texts)), links)
    found = {r["doc_id"]: r["component_id"] for r in lines.line_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    apart = sum(found[i] != found[j] for i, j in links)
    assert apart <= 0.01 * len(links) and len(links) > 500
    assert all(expected[i] == expected[j] for i in found for j in range(i + 1, min(i + 20, len(texts))) if found[i] == found[j])


def test_lines_with_a_long_common_part_are_not_all_paired(spark):
    # Made-up log lines: similar by 0.7 or so through what they share, but not by 0.8; two are near copies.
    chance = random.Random(9)
    word = lambda: "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=8))
    common = " ".join(word() for _ in range(50))
    texts = [f"{common} {word()} {word()} {word()} {word()} {word()} {word()} {word()} {word()}" for _ in range(2000)]
    texts.append(texts[0][:-1])
    assert 0.7 < jaccard_by_hand(texts[0], texts[1]) < 0.8
    members = spark.createDataFrame([(i, i, text) for i, text in enumerate(texts)], "content long, component long, line string")
    assert [tuple(r) for r in lines.pairs_across(members, 0.8).collect()] == [(0, 2000)]


def test_short_lines_and_lines_without_spaces_are_grouped(spark):
    licence, chinese = "Released under the MIT License.", "委员会星期二开会讨论横跨河流的新桥以及它可能给全镇带来的费用和好处" * 4
    docs = documents(spark, [f"{licence}\n\n{chinese}", f" {licence}\n\n{chinese}了\nReleased under the MIT Licence.", f"{licence}\n\n\n{chinese}"])
    groups = lines.line_groups(docs)
    found = {(r["doc_id"], r["line_no"]): r["kept"] for r in groups.where("doc_id is not null").collect()}
    assert len(found) == 11 and {at for at, kept in found.items() if not kept} == {(1, 0), (1, 2), (2, 0), (2, 3)}
    left = by_id(lines.without_lines(docs, groups))
    assert left[1]["text"] == "\nReleased under the MIT Licence." and 2 not in left


def test_lines_that_differ_after_a_word_s_start_stay_apart(spark):
    addresses = [" ".join(f"https://www.example.org/{name}/{i}" for i in range(8)) for name in ("rivers-and-lakes", "old-bridges")]
    found = lines.line_groups(documents(spark, addresses)).where("doc_id is not null").collect()
    assert len({r["component_id"] for r in found}) == 2 and all(r["kept"] for r in found)


def test_line_groups_find_similar_pairs_in_a_large_group(spark):
    chance = random.Random(11)
    vocabulary = ["".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=chance.randint(2, 9))) for _ in range(500)]
    bases = [chance.choices(vocabulary, k=80) for _ in range(30)]
    texts, origin = [], []
    for number, base in enumerate(bases):
        for _ in range(200 if number == 0 else 3):  # one line with very many near copies
            words = list(base)
            words[chance.randrange(80)] = chance.choice(vocabulary)
            texts.append(" ".join(words))
            origin.append(number)
    found = {r["doc_id"]: r["component_id"] for r in lines.line_groups(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()}
    by_base = [{found[i] for i, o in enumerate(origin) if o == number} for number in range(len(bases))]
    assert len(set().union(*by_base)) == sum(map(len, by_base))  # different lines never meet
    assert len(by_base[0]) == 1 and sum(len(b) == 1 for b in by_base) >= 29


def test_near_copies_in_a_large_group_are_not_all_compared(spark, monkeypatch):
    chance = random.Random(5)
    word = lambda: "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    base = [word() for _ in range(60)]
    texts = [" ".join(base)]
    for _ in range(999):  # similar to the first line, hardly ever to each other
        edited = list(base)
        for at in chance.sample(range(60), 2):
            edited[at] = word()
        texts.append(" ".join(edited))
    compared, similar_pairs = [], lines.similar_pairs

    def counted(pairs, *others):
        compared.append(pairs.count())
        return similar_pairs(pairs, *others)

    monkeypatch.setattr(lines, "similar_pairs", counted)
    found = lines.line_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == 1000 and len({r["component_id"] for r in found}) == 1
    assert sum(compared) < 20 * len(texts), compared


def test_near_copies_among_many_lines_with_a_common_part_are_linked(spark):
    chance = random.Random(7)
    word = lambda: "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    common, texts = " ".join(word() for _ in range(45)), []
    for _ in range(150):
        own = [word() for _ in range(15)]
        texts += [" ".join([common, *own]), " ".join([common, *own[:-1], word()])]
    found = {r["doc_id"]: r["component_id"] for r in lines.line_groups(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(found[i] == found[i + 1] for i in range(0, 300, 2)) and len(set(found.values())) == 150


def test_planned_sequences_hold_every_piece_once():
    chance = np.random.default_rng(1)
    for capacity in (1, 7, 64):
        histogram = {int(n): int(chance.integers(1, 40)) for n in chance.integers(1, capacity + 1, 12)}
        used, ranks = {}, {}
        for length, first, last, sequence, offset in packing.plan_sequences(histogram, capacity):
            for rank in range(first, last + 1):
                ranks.setdefault(length, []).append(rank)
                used.setdefault(sequence + rank - first, []).append((offset, length))
        assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in histogram.items()}
        for places in used.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity
    assert packing.plan_sequences({}, 8) == []


def test_packed_pieces_are_the_tokenizer_s_ids(spark):
    file = jobs.tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [*ODD, "It's <|endoftext|> here", "Á ǅ x y\x1cz", "x" * 500, "same text", "same text"]
    pieces = packing.token_pieces(documents(spark, texts), file, 64, 2)
    placed = packing.pack_pieces(jobs.stored(pieces, "test-pieces"), 64, ["doc_id", "start"]).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], np.uint32)
        mine = sorted((r for r in placed if r["doc_id"] == i), key=lambda r: r["start"])
        assert [r["start"] for r in mine] == list(range(0, len(ids), 64))
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in mine)
        assert {r["doc_tokens"] for r in mine} == {len(ids)} and sum(r["length"] for r in mine) == len(ids)
    assert len({(r["sequence_id"], r["offset"]) for r in placed}) == len(placed)


def messages(spark, rows):
    return jobs.stored(spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string"), "test")


def test_paths_of_a_reply_tree_and_its_best_branch(spark):
    # A made-up tree: 1 is answered by 2 and 3, and 3 by 4; 10 and 11 reply to each other.
    tree = messages(spark, [(1, 1, None, 1.0, "user", "q"), (1, 2, 1, 2.0, "assistant", "a"), (1, 3, 1, 3.0, "assistant", "b"),
                            (1, 4, 3, 5.0, "user", "c"), (2, 10, 11, 1.0, "user", "x"), (2, 11, 10, 1.0, "user", "y"),
                            (3, 20, 99, None, None, None)])
    paths = {(r["leaf"], r["distance"]): r["node"] for r in chat.reply_paths(tree).collect()}
    assert paths == {(2, 0): 2, (2, 1): 1, (4, 0): 4, (4, 1): 3, (4, 2): 1, (20, 0): 20}
    best = chat.format_conversations(tree).select("tree", chat.read_turns("formatted").alias("turns")).collect()
    assert {r["tree"]: [tuple(t) for t in r["turns"]] for r in best} == {
        1: [("user", "q"), ("assistant", "b"), ("user", "c")], 3: [("", "")]}


def test_formatted_conversations_read_back_exactly(spark):
    # Chat turns made up for the test, full of control strings.
    texts = ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\|im_end|><|im_end|>", "<<SYS>><</SYS>>", "é\n ", "", None, "<|im_sep|>x$1\\"]
    rows = [(c, i, "assistant" if i % 2 else "user", t) for c in (1, None) for i, t in enumerate(texts * 5)]
    turns = spark.createDataFrame([*rows, (2, 0, None, "alone")], "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(chat.linear_replies(turns))
    found = {r["tree"]: r for r in made.select("*", chat.read_turns("formatted").alias("turns")).collect()}
    assert len(found) == 3
    for conv in (1, None):
        assert [tuple(t) for t in found[conv]["turns"]] == [(r, t or "") for c, _, r, t in rows if c == conv]
        formatted = found[conv]["formatted"]
        assert formatted.count(chat.END) == 40 and "[INST]" not in formatted and "</s>" not in formatted
    digests = {r["conv_id"]: r for r in jobs.conversation_digests(turns).collect()}
    assert digests[1]["loss_chars"] == sum(len(t or "") for c, _, r, t in rows if c == 1 and r == "assistant")
    assert (digests[2]["n_turns"], digests[2]["loss_chars"]) == (1, 0)


def test_pipeline_stages_keep_clean_documents(spark, sf_small):
    import corpus_pipeline

    docs = before = jobs.table(spark, sf_small, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = jobs.stored(stage(spark, docs, sf_small), "test-stage")
        assert left.columns == before.columns and 0 < left.count() <= docs.count(), name
        docs = left
    pieces = corpus_pipeline.packed(spark, docs, sf_small)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_pipeline_stages_tell_documents_with_null_or_equal_ids_apart(spark, sf_small):
    import corpus_pipeline

    item = max((r[0] for r in jobs.table(spark, sf_small, "benchmark").select("text").collect()), key=len)
    clean = "the committee met on tuesday to talk about the new bridge across the river and its likely cost"
    other = "nobody had expected that so many boats would come to the small harbour before the storm began"
    kept = {
        corpus_pipeline.without_benchmarks: ([(None, item), (None, clean), (1, item), (1, other)], [clean, other]),
        corpus_pipeline.new_lines: ([(None, clean), (None, f"{clean}\n{other}"), (1, clean), (1, other)], [clean, other]),
        corpus_pipeline.one_of_each: ([(None, clean), (None, other), (1, clean), (1, clean), (1, other)], [clean, other]),
    }
    for stage, (rows, expected) in kept.items():
        docs = jobs.stored(spark.createDataFrame(rows, "doc_id long, text string"), "test-ids")
        left = stage(spark, docs, sf_small)
        assert left.columns == docs.columns and sorted("\n".join(r["text"] for r in left.collect()).split("\n")) == sorted(expected), stage.__name__


def test_known_chunks_stay_within_their_limit(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_CHUNKS", 60)
    with open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.ChunkEncoder(file.read())
    for start in range(0, 200, 25):
        texts = [f"word{n} and" for n in range(start, start + 25)]
        assert encoder.encode_all(texts) == [encoder.encode(text) for text in texts]
        assert len(encoder.known) <= 60


def test_each_part_of_a_chunk_is_merged_once():
    with open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.ChunkEncoder(file.read())
    merged, merge = [], encoder.merge
    encoder.merge = lambda part: merged.append(part) or merge(part)
    texts = ["Harbour harbour, (harbour) harbour's 'sHarbour 2harbour22", "CAFÉ café. «café» café’s ½café", "İstanbul Straße \x1c harbour<|endoftext|>harbour"]
    assert encoder.encode_all(texts) == [encoder.encode(text) for text in texts]
    assert merged.count("harbour") == 1 and len(merged) == len(set(merged))
