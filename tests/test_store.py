"""Commits of several writers, and merges that stop on conflicting versions."""

from __future__ import annotations

import uuid

import pytest

from loanbook import jobs
from loanbook.operators.merge import ConflictingVersions
from loanbook.session import shared_dir
from loanbook.sources.store import TableMoved, TableStore


def test_a_writer_cannot_undo_the_commit_of_another(spark):
    root = shared_dir(spark, "test-store", uuid.uuid4().hex)
    first = TableStore(spark, root)
    first.write("numbers", spark.range(3))
    second = TableStore(spark, root)
    assert second.row_count("numbers") == 3
    first.write("numbers", spark.range(5))
    with pytest.raises(TableMoved, match="numbers"):
        second.write("numbers", spark.range(4))
    assert second.read("numbers").count() == 5
    second.write("numbers", spark.range(6))
    assert TableStore(spark, root).row_count("numbers") == 6


def test_a_commit_starts_no_python_workers(spark, monkeypatch):
    def refuse(*_args, **_kwargs):
        raise AssertionError("the commit record was made from Python rows")

    store = TableStore(spark, shared_dir(spark, "test-store", uuid.uuid4().hex))
    staged = {"few": store.stage("few", spark.range(2)), "many": store.stage("many", spark.range(9))}
    monkeypatch.setattr(type(spark.sparkContext), "parallelize", refuse)
    store.commit(staged)
    again = TableStore(spark, store.root)
    assert again.current_versions() == staged
    assert again.commits().select("committed_at").distinct().count() == 1


def test_an_extended_table_writes_only_the_added_rows(spark):
    store = TableStore(spark, shared_dir(spark, "test-store", uuid.uuid4().hex))
    rows = lambda *keys: spark.createDataFrame([(key, key is None) for key in keys], "k long, is_new boolean")
    store.write("numbers", rows(1, 2, None).drop("is_new"))
    for added in ((2, None), ()):
        store.commit({"numbers": store.extend("numbers", rows(*added).drop("is_new"))})
    again = TableStore(spark, store.root)
    assert again.row_count("numbers") == 5
    assert sorted(str(r.k) for r in again.read("numbers").collect()) == ["1", "2", "2", "None", "None"]
    assert spark.read.parquet(f"{store.root}/numbers").count() == 5

    store.merge("numbers", rows(1), "k", "is_new")
    assert store.read("numbers").count() == 5
    with pytest.raises(ValueError, match="merged changes"):
        store.extend("numbers", rows(3).drop("is_new"))


def test_a_merge_can_stop_on_conflicting_versions(spark, odd_dir):
    store = TableStore(spark, shared_dir(spark, "test-store", uuid.uuid4().hex))
    with pytest.raises(ConflictingVersions):
        jobs.fct_payment_upsert(spark, odd_dir, store=store, latest_wins=False)
    before = store.row_count("fct_payments")
    assert jobs.fct_payment_upsert(spark, odd_dir, store=store).count() >= before
