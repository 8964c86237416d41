"""Streams over arriving files: resumed runs equal the batch results."""

from __future__ import annotations

import glob
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.operators import merge as MG
from loanbook.plans import facts as FC
from loanbook.plans import staging as S
from loanbook.session import shared_dir
from loanbook.sources.raw import read_raw
from loanbook.sources.store import TableStore
from loanbook.streaming import arrivals as ST


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def split_into_files(spark, df, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files in random row order; return their paths."""
    folder = shared_dir(spark, "test-arrivals", uuid.uuid4().hex)
    df.repartition(parts, F.rand(11)).write.parquet(folder)
    return sorted(glob.glob(os.path.join(local_path(folder), "part-*.parquet")))


def new_landing(spark) -> str:
    folder = local_path(shared_dir(spark, "test-landing", uuid.uuid4().hex))
    os.makedirs(folder)
    return folder


def same_rows(a, b) -> None:
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_loan_stream_resumes_and_equals_batch_merge(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    files = split_into_files(spark, read_raw(spark, raw_dir, "loan_updates"), 4)
    landing = new_landing(spark)
    store = TableStore(spark, shared_dir(spark, "test-stream-store", uuid.uuid4().hex))
    for path in files[:2]:
        shutil.copy(path, landing)
    jobs.stream_loan_upsert(spark, raw_dir, store=store, source=landing, max_files_per_trigger=1)
    for path in files[2:]:
        shutil.copy(path, landing)
    resumed = jobs.stream_loan_upsert(spark, raw_dir, store=store, source=landing, max_files_per_trigger=1)
    expected = jobs.fct_loan_upsert(spark, raw_dir)
    same_rows(resumed, expected)
    assert resumed.select("loan_id").distinct().count() == resumed.count()
    again = jobs.stream_loan_upsert(spark, raw_dir, store=store, source=landing)
    same_rows(again, expected)


def test_payment_stream_equals_batch_merge(spark, odd_dir):
    files = split_into_files(spark, read_raw(spark, odd_dir, "payment_updates"), 3)
    landing = new_landing(spark)
    store = TableStore(spark, shared_dir(spark, "test-stream-store", uuid.uuid4().hex))
    shutil.copy(files[0], landing)
    jobs.stream_payment_upsert(spark, odd_dir, store=store, source=landing)
    for path in files[1:]:
        shutil.copy(path, landing)
    resumed = jobs.stream_payment_upsert(spark, odd_dir, store=store, source=landing, max_files_per_trigger=1)
    same_rows(resumed, jobs.fct_payment_upsert(spark, odd_dir))


def test_replayed_batch_changes_nothing(spark, odd_dir):
    store = TableStore(spark, shared_dir(spark, "test-stream-store", uuid.uuid4().hex))
    initial = FC.fct_loan_originations(S.stg_loans(read_raw(spark, odd_dir, "raw_loans")))
    mark = ST.prepare_fact(store, "fct_loan_originations", lambda: initial)
    merger = ST.FactMerger(store, "fct_loan_originations", "loan_id", mark)
    batch = FC.fct_loan_originations(S.stg_loans(read_raw(spark, odd_dir, "loan_updates")))
    merger(batch, 0)
    once = store.read("fct_loan_originations").collect()
    merger(batch, 0)
    twice = store.read("fct_loan_originations")
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_older_row_arriving_later_does_not_replace_newer(spark, odd_dir):
    updates = FC.fct_loan_originations(S.stg_loans(read_raw(spark, odd_dir, "loan_updates")))
    target = FC.fct_loan_originations(S.stg_loans(read_raw(spark, odd_dir, "raw_loans")))
    mark = MG.high_water_mark(target)
    counted = MG.counted_rows(updates, mark, target_is_empty=False)
    times = sorted(r["loaded_at"] for r in counted.select("loaded_at").collect())
    middle = times[len(times) // 2]
    newer_first = MG.merge_latest_wins(target, counted.where(F.col("loaded_at") >= middle), "loan_id")
    then_older = MG.merge_latest_wins(newer_first, counted.where(F.col("loaded_at") < middle), "loan_id")
    one_shot = MG.upsert(target, MG.latest_per_key(counted, "loan_id"), "loan_id")
    same_rows(then_older, one_shot)


@pytest.mark.parametrize("table,job,clean", [
    ("loan_updates", jobs.stream_loan_staging, S.stg_loans),
    ("payment_updates", jobs.stream_payment_staging, S.stg_payments),
])
def test_staging_stream_appends_each_row_once(spark, odd_dir, table, job, clean):
    files = split_into_files(spark, read_raw(spark, odd_dir, table), 3)
    landing = new_landing(spark)
    root = shared_dir(spark, "test-stream-staging", uuid.uuid4().hex)
    shutil.copy(files[0], landing)
    job(spark, odd_dir, root=root, source=landing, max_files_per_trigger=1)
    for path in files[1:]:
        shutil.copy(path, landing)
    job(spark, odd_dir, root=root, source=landing, max_files_per_trigger=1)
    resumed = job(spark, odd_dir, root=root, source=landing)
    same_rows(resumed, clean(read_raw(spark, odd_dir, table)))


def test_registered_staging_stream_reads_whole_table(spark, sf_small):
    got = jobs.stream_payment_staging(spark, sf_small)
    same_rows(got, S.stg_payments(read_raw(spark, sf_small, "payment_updates")))
