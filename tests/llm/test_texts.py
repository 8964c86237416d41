"""Operators that read each text on its own: quality, tokens, language, toxicity, benchmark leaks and secrets."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanbook.llm import jobs, language, leaks, quality, secret_scan, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string, fingerprint string"
ODD = [None, "", "   ", "\n\n", "word", "é" * 3, "a b " * 4000]


def documents(spark, texts, lang=None):
    """A row per text, with columns whose names clash with those that operators add, and one row without an id."""
    rows = [(i, t, lang, None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def repeated_by_hand(words, window=8):
    seen = Counter(tuple(words[i:i + window]) for i in range(len(words) - window + 1))
    return len({i + k for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for k in range(window)})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=60))
def test_repeated_words_match_counting_windows(words):
    assert quality.repeated_words(words) == repeated_by_hand(words)


def test_quality_ledger_of_odd_texts(spark):
    text = "# one two\nsame line\nsame line\n\n" + "w " * 20
    found = by_id(quality.quality_ledger(documents(spark, [*ODD, text, text])))
    assert len(found) == len(ODD) + 3
    row = found[len(ODD)]
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"]) == (27, 43, 1, 1)
    assert row["n_repeat_words"] == 20
    assert found[0]["n_words"] == found[3]["n_words"] == 0
    assert found[0]["fail_bits"] & quality.policy_mask(["too_few_words"])


def test_ablation_counts_what_a_rule_alone_removes(spark):
    ledger = spark.createDataFrame([(b,) for b in (0, 1, 1, 2, 3, 4)], "fail_bits long")
    found = {r["rule"]: (r["failed"], r["failed_alone"]) for r in quality.ablations(ledger, "base-1").collect()}
    assert found == {"too_few_words": (3, 2), "repeated_passages": (2, 1)}
    empty = quality.ablations(ledger.limit(0), "base-1").collect()
    assert {(r["failed"], r["failed_alone"]) for r in empty} == {(0, 0)}


@pytest.fixture(scope="module")
def byte_tokens():
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return token_counts.merger(file.read()), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None)
@given(text=st.text(max_size=60) | st.text("aeth 'sl\n<|endoftx>", max_size=80))
def test_token_counts_are_the_tokenizer_s(byte_tokens, text):
    merger, tokenizer = byte_tokens
    assert merger.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_token_counts_of_odd_texts(spark, byte_tokens):
    texts = [*ODD, "<|endoftext|>x", "long" * 300]
    found = by_id(token_counts.count_tokens(documents(spark, texts), jobs.tokenizer_file("byte_bpe_50k.json")))
    for i, text in enumerate(texts):
        tokens = len(byte_tokens[1].encode(text or "", add_special_tokens=False).ids)
        assert (found[i]["n_tokens"], found[i]["over_limit"]) == (tokens, tokens > 1024)
        assert found[i]["n_bytes"] == len((text or "").encode())


def test_forward_pass_sums_all_segmentations():
    pieces = language.Pieces([f"{language.WORD_START}a", "a", "b", "ab", "ba"])
    chances = np.append(np.array([0.3, 0.2, 0.15, 0.25, 0.1]), 0.0)[:, None]
    chance = dict(zip([f"{language.WORD_START}a", "a", "b", "ab", "ba"], chances[:, 0]))
    word = f"{language.WORD_START}abab"

    def total(rest):
        if not rest:
            return 1.0
        return sum((chance.get(rest[:n], language.UNKNOWN_LETTER if n == 1 else 0)) * total(rest[n:])
                   for n in range(1, len(rest) + 1))

    letters = language.codes([word]).reshape(1, -1)
    assert np.isclose(language.forward(pieces.lattice(letters), chances, 5, 1)[-1][0, 0], total(word))


def test_languages_of_held_out_documents(spark, sf_mid):
    docs = jobs.table(spark, sf_mid, "documents")
    truth = {r["doc_id"]: r["lang"] for r in docs.select("doc_id", "lang").collect()}
    held = [r for r in jobs.document_languages(spark, sf_mid).collect() if r["held_out"]]
    assert len(held) > 150
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in held]) > 0.95


def test_languages_of_odd_texts(spark):
    model = jobs.language_model(documents(spark, ["the cat and the dog"] * 3, "en"))
    found = by_id(language.predict_languages(documents(spark, [None, "", "12 !?", "the cat"]), model))
    assert [found[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "en"]
    untrained = jobs.language_model(documents(spark, ["text"]))
    assert {r["lang_pred"] for r in language.predict_languages(documents(spark, ["text"]), untrained).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, sf_mid):
    toxic = {r["doc_id"]: r["toxic"] for r in jobs.table(spark, sf_mid, "labels").collect()}
    held = [r for r in jobs.document_toxicity(spark, sf_mid).collect() if r["held_out"] and r["doc_id"] in toxic]
    right = np.mean([r["predicted"] == toxic[r["doc_id"]] for r in held])
    assert len(held) > 80 and right > 0.93


def test_toxicity_without_labels_is_even(spark):
    docs = documents(spark, ODD)
    model = toxicity.train_toxicity(spark.createDataFrame([("a", None), (None, 1)], "text string, toxic int"))
    assert {(r["score"], r["predicted"]) for r in toxicity.score_toxicity(docs, model).collect()} == {(0.5, 0)}


def test_copies_of_a_labelled_text_count_once(spark):
    labelled = [(f"{word} words number {i}", toxic) for i in range(20) for word, toxic in (("kind", 0), ("nasty", 1))]
    once, often = (toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
                   for rows in (labelled, labelled + labelled[:1] * 500))
    assert np.allclose(once.score("nasty words"), often.score("nasty words")) and once.score("nasty words") > 0.5


def test_labels_meet_hashes_instead_of_texts(spark, tmp_path):
    # Made-up texts: a copy, a null, a document without a label and labels that say nothing.
    texts = ["one", "one", None, "two", "three", "four"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 1), (3, 0), (4, None), (9, 1)], "doc_id long, toxic int")
    chosen = toxicity.labelled_texts(docs, labels)
    assert sorted(map(tuple, chosen.collect())) == [("one", 1), ("two", 0)]
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan  # no text is shuffled


def distance_by_hand(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=9), st.text("abc", max_size=14))
def test_edit_distance_matches_the_table_method(item, text):
    assert leaks.edit_distance_inside(item, text) == distance_by_hand(item, text)


def test_leaks_within_the_budget_are_found(spark):
    item = "which of these rivers flows north through the old town before it meets the sea at last"
    changed = item.replace("rivers", "rivets").replace("old", "odd").replace("meets", "meet")
    far = item.replace("rivers", "roads").replace("flows", "leads").replace("town", "fort")
    texts = [*ODD, f"Intro. {item.upper()} end", f"x {changed} y", f"x {far} y", item[:40]]
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, " ")], "item_id long, text string")
    found = leaks.find_leaks(documents(spark, texts), benchmark).collect()
    start = len(ODD)
    assert {(r["doc_id"], r["item_id"], r["distance"]) for r in found} == {(start, 7, 0), (start + 1, 7, 3)}
    assert leaks.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def secrets_by_hand(text):
    found = []
    for m in re.finditer(r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text, re.A):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, m.end(), "assign"))
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_secrets_match_a_plain_scan(spark):
    # All credentials here are made up for the test.
    parts = ["Password: hunter22", "api_key='ab12cd34'", "token=secret=abc", "secret=token : abcdefgh", "AKIA" + "Z9" * 8,
             "0a" * 12, "0a" * 11, "é TOKEN = \"éx", "passwd:short", "\n"]
    texts = [*ODD, *parts, *(f"{a} ü {b}" for a, b in product(parts, parts))]
    kinds = {rule.kind for rule in secret_scan.BASE_RULES}
    found = by_id(secret_scan.find_secrets(documents(spark, texts)))
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i]["spans"] if s["kind"] in kinds] == secrets_by_hand(text or ""), text


def test_secrets_of_a_text_with_thousands(spark):
    # All credentials here are made up for the test.
    text = " ü ".join(["0a" * 12, "token=abcdefgh", "0a" * 11] * 2500)
    found = secret_scan.find_secrets(documents(spark, [text]), secret_scan.BASE_RULES).where("doc_id = 0").first()
    assert [tuple(s) for s in found["spans"]] == secrets_by_hand(text)


def test_trigrams_that_a_pattern_needs():
    assert secret_scan.required_trigrams("ab(cd|ef)?gh") == [{"abc", "bcd", "cdg", "dgh"}, {"abe", "bef", "efg", "fgh"}, {"abg", "bgh"}]
    assert secret_scan.required_trigrams("abc|d+") is None
    assert secret_scan.required_trigrams("TOKEN[0-9]+x") == [{"tok", "oke", "ken"}]


def test_vocabulary_folder_comes_from_the_environment():
    assert jobs.tokenizer_file("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
