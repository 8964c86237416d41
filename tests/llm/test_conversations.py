"""Shared openings, host reputations and conversation repair, against plain-Python versions on made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanbook.llm import group_streams, jobs, reputation, structure

TURNS = "conv_id long, turn long, role string, text string, place string, left string"  # the last two clash with internal names


def by_conversation(rows):
    """Role and text of each conversation's turns in order, nulls empty."""
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in found.items()}


def tree_by_hand(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (own + sum(below[c][0] for c in children[node]), sum(below[c][1] for c in children[node]) or 1)
    return {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), below[node][1], below[node][0],
             hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, convs in members.items()}


def made_up_conversations(seed: int, roles, texts, conversations: int = 150, longest: int = 6):
    # Made-up turns, drawn from few texts so that openings repeat; turn numbers have gaps, one is null here and there.
    rng = random.Random(seed)
    return [(conv, None if rng.random() < 0.05 else 2 * turn, rng.choice(roles), rng.choice(texts), "x", "y")
            for conv in range(-20, conversations) for turn in range(rng.randint(1, longest))]


def test_tree_of_shared_openings(spark):
    rows = made_up_conversations(1, ["user", "assistant"], ["hi", "a longer text", "", None, "ß\n"])
    same = [(conv, turn, role, "again", "x", "y") for conv in range(1000, 1300) for turn, role in enumerate(("user", "assistant"))]
    rows = [*rows, *same, (None, 0, "user", "of no conversation", "x", "y"), (7, 1, None, None, "x", "y")]
    ids = spark.createDataFrame([(conv,) for conv in {row[0] for row in rows} | {5000, 5001}], "conv_id long")
    turns = spark.createDataFrame(rows, TURNS)
    expected = by_conversation(rows) | {5000: [], 5001: []}
    assert {tuple(r) for r in jobs.shared_openings(turns, ids).collect()} == tree_by_hand(expected)
    without = {tuple(r) for r in jobs.shared_openings(turns).collect()}
    assert without == tree_by_hand(by_conversation(rows))
    assert jobs.shared_openings(turns.limit(0)).count() == 0


def cheapest_by_search(turns):
    """Cost, audit and texts of the cheapest repair, by trying edits in order of cost and alphabet."""
    seen, faults = set(), []
    for role, text in turns:
        said = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    follows, names = {"": "su", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    open_paths, closed = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, said = heapq.heappop(open_paths)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, "\n".join(said), [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        if (at, last) in closed:
            continue
        closed.add((at, last))
        new = [role for role in follows[last] if role != "s"]
        for role in new:
            heapq.heappush(open_paths, (cost + 3, audit + "I", at, role, (*said, f"{names[role]}:")))
        if at == len(turns):
            continue
        role, text = turns[at]
        heapq.heappush(open_paths, (cost + 4, audit + "D", at + 1, last, said))
        if faults[at] not in ("blank", "duplicate"):
            extra = 3 if faults[at] == "truncated" else 0
            if role and role[0] in follows[last]:
                heapq.heappush(open_paths, (cost + extra, audit + "K", at + 1, role[0], (*said, f"{role}:{text}")))
            for other in new:
                heapq.heappush(open_paths, (cost + extra + 3, audit + "R", at + 1, other, (*said, f"{names[other]}:{text}")))


@pytest.mark.parametrize("seed", [1, 2])
def test_repairs_are_the_cheapest(spark, seed):
    rows = made_up_conversations(seed, ["user", "assistant", "system", "tool", None], ["Yes.", "No!\n", "Why", " \t", None, "Ü?", "It is."], longest=9)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x", "y")], TURNS)
    ids = turns.select("conv_id").where("conv_id is not null").union(spark.createDataFrame([(9999,)], "conv_id long"))
    found = {r["conv_id"]: r for r in jobs.repaired_conversations(turns, ids).collect()}
    expected = by_conversation(rows) | {9999: []}
    assert found.keys() == expected.keys()
    for conv, said in expected.items():
        cost, audit, text, faults = cheapest_by_search(said)
        r = found[conv]
        assert [r["cost"], r["audit"], r["repaired_sha256"]] == [cost, audit, hashlib.sha256(text.encode()).hexdigest()], said
        assert [r["blank"], r["duplicate"], r["truncated"]] == faults
        assert r["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
        numbers = [row[1] for row in rows if row[0] == conv and row[1] is not None]
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
    assert jobs.repaired_conversations(turns.limit(0), ids.limit(0)).count() == 0


def test_long_conversations_are_repaired_across_batches_and_spills(spark, monkeypatch):
    # A made-up conversation whose turns take several batches and several blocks of stored choices.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    try:
        turns = spark.range(80_001).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.expr(
            "if(id = 40000, 'assistant', if(id % 2 = 0, 'user', 'assistant'))").alias("role"), F.concat("id", F.lit(".")).alias("text"))
        found = jobs.repaired_conversations(turns, turns).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    # One turn has the wrong role, and the last user's turn has no answer.
    assert [(r["cost"], r["audit"]) for r in found] == [(6, "K" * 40_000 + "R" + "K" * 40_000 + "I")]


def test_stored_choices_come_back_in_order():
    repair = structure.Repair()
    repair.BLOCK = 6
    for _ in range(5):
        repair.add(["a", "u"], ["", ""])
    assert [(step, edit) for step, _, edit, _ in repair.results()] == [(i, "K") for i in range(1, 11)]


def test_digests_of_joined_texts(spark):
    rows = spark.createDataFrame([("a", 2, "y"), ("a", 1, "x"), ("b", 1, ""), ("a", 3, "")], "k string, place int, text string")
    found = {r["k"]: r["sha256"] for r in group_streams.joined_digests(rows, ",").collect()}
    assert found == {"a": hashlib.sha256(b"x,y,").hexdigest(), "b": hashlib.sha256(b"").hexdigest()}


def strength_by_hand(groups):
    groups = [(n, good, prior) for n, good, prior in groups if n]
    pairs = sum(n * (n - 1) for n, _, _ in groups)
    if not pairs:
        return reputation.STRONGEST
    alike = sum((good - n * prior) ** 2 / (prior * (1 - prior)) - n for n, good, prior in groups) / pairs
    return reputation.STRONGEST if alike <= 1 / (reputation.STRONGEST + 1) else max(1 / min(alike, 1) - 1, 1)


def shares_by_hand(pages):
    """Posterior share and weight of each host from (host, good) rows, level by level."""
    def ends(host):
        labels = host.split(".")
        long = 2 if ".".join(labels[-2:]) in reputation.TWO_LABEL_SUFFIXES else 1
        return ".".join(labels[-long:]), ".".join(labels[-long - 1:]), host

    known = [good for _, good in pages if good is not None]
    above = {"": ((sum(known) + 1) / (len(known) + 2), 0)}
    for level in range(3):
        counts = defaultdict(lambda: [0, 0, None])
        for host, good in pages:
            path = ends(host)
            group = counts[path[level]]
            group[2] = above[path[level - 1] if level else ""][0]
            if good is not None:
                group[0], group[1] = group[0] + 1, group[1] + good
        strength = strength_by_hand(counts.values())
        above = {name: ((strength * prior + good) / (strength + n), strength + n) for name, (n, good, prior) in counts.items()}
    return above


def test_host_reputations_are_shrunk_level_by_level(spark):
    # Made-up hosts: one domain is mostly bad, one bad host lies in a good domain, one host has no label.
    rng = random.Random(3)
    shares = {"a.bad.com": 0.1, "b.bad.com": 0.2, "new.bad.com": None, "a.good.com": 0.9, "b.good.com": 0.95, "worst.good.com": 0.05,
              "shop.co.uk": 0.8, "www.shop.co.uk": 0.7, "other.org": 0.9, "": 0.5, "localhost": 0.9}
    pages = [(host, None if share is None or rng.random() < 0.3 else int(rng.random() < share)) for host, share in shares.items() for _ in range(60)]
    found = {r["host"]: r for r in reputation.host_reputations(spark.createDataFrame(pages, "host string, good int")).collect()}
    expected = shares_by_hand(pages)
    assert found.keys() == expected.keys()
    for host, (share, weight) in expected.items():
        assert (found[host]["share"], found[host]["weight"]) == pytest.approx((share, weight)), host
    urls = spark.createDataFrame([(i, f"https://{host}/{i}", "x") for i, (host, _) in enumerate(pages)], "page_id int, url string, host string")
    labels = spark.createDataFrame([(i, good, "x") for i, (_, good) in enumerate(pages)], "page_id int, good int, rule string")
    blocked = {r["host"] for r in reputation.judge_pages(urls, labels).where("verdict = 'block'").collect()}
    assert blocked >= {"a.bad.com", "b.bad.com", "worst.good.com"} and not blocked & {"a.good.com", "b.good.com", "other.org", "shop.co.uk"}


def test_rules_for_urls(spark):
    rules = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"))
    cases = {  # url: host, path, rule
        "http://WWW.Example.org/es/1?x=/fr/": ("www.example.org", "/es/1", "example.org/es/"), "x://example.org/es": ("example.org", "/es", "org/"),
        "http://example.org": ("example.org", "", None), "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org?/en/1": ("example.org", "", None), "http://example.org/en/12#a://b": ("example.org", "/en/12", "example.org/en/1"),
        "https://É.com/fr/\n/x": ("É.com", "/fr/\n/x", "com/fr/"), "a.com/fr/": ("", "", None), "": ("", "", None), None: ("", "", None),
        "a://b://c.org/": ("b:", "//c.org/", None), "http://a.b.com/fr": ("a.b.com", "/fr", None)}
    urls = spark.createDataFrame([(url,) for url in cases], "url string").withColumn("page_id", F.lit(1))
    labels = spark.createDataFrame([], "page_id int, good int")
    verdicts = dict(rules) | {None: "allow"}
    judged = reputation.judge_pages(urls, labels, rules).collect()
    expected = [(1, host, path, rule, verdicts[rule]) for host, path, rule in cases.values()]
    assert sorted(map(tuple, judged), key=str) == sorted(expected, key=str)
    assert reputation.judge_pages(urls.limit(0), labels, rules).count() == 0
