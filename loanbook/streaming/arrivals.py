"""Staging tables and facts kept current from a stream of arriving files.

Arriving raw files are read with Structured Streaming under their declared
schema. Two kinds of sink are offered:

* an append sink, where each cleaned row is written once through Spark's
  file sink, whose commit log together with the checkpoint gives
  exactly-once output across restarts;
* a merge sink, where each micro-batch is merged into a stored fact by key.
  The merge is idempotent (a batch applied twice, or batches applied in any
  order, give the same table), so replaying the last batch after a failure is
  harmless, and the checkpoint keeps a restart from losing or re-reading
  files.

The high-water mark a fact stream filters on is fixed when the stream is
first started and kept beside the fact, so a restart filters exactly as the
first run did.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanbook.operators import merge as MG
from loanbook.sources.store import TableStore

MARK_SCHEMA = T.StructType([T.StructField("mark", T.TimestampNTZType())])


_GLOB_CHARS = set("{}[]*?\\")


def as_stream_path(path: str) -> str:
    """``path`` as a glob, so that a single file can be a stream source.

    A file source takes a plain path as the base of partition discovery,
    which must be a folder; a one-item glob ``{name}`` matches the same file
    or folder without that requirement.
    """
    if any(ch in _GLOB_CHARS for ch in path):
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}" if parent else f"{{{name}}}"


def read_arrivals(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder, file or glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_stream_path(path))


def _run(writer, available_now: bool) -> StreamingQuery:
    trigger = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = trigger.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def append_stream(rows: DataFrame, output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every streamed row to the Parquet table at ``output_path``; with ``available_now`` only what is there now."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def stream_mark(store: TableStore, fact: str) -> dt.datetime | None:
    """The mark fixed when the stream into ``fact`` was first started."""
    row = store.read(f"{fact}_stream_mark").first()
    return row["mark"] if row else None


def prepare_fact(store: TableStore, fact: str, initial: Callable[[], DataFrame]) -> dt.datetime | None:
    """Write the starting fact and fix its mark, unless a stream already started.

    The fact and its mark are committed together, so a stop between the two
    cannot leave a fact without a mark.
    """
    name = f"{fact}_stream_mark"
    if store.exists(name):
        return stream_mark(store, fact)
    staged = {}
    if not store.exists(fact):
        staged[fact] = store.stage(fact, initial())
        target = store.spark.read.parquet(store.version_path(fact, staged[fact][0]))
    else:
        target = store.read(fact)
    mark = MG.high_water_mark(target)
    staged[name] = store.stage(name, store.spark.createDataFrame([(mark,)], MARK_SCHEMA))
    store.commit(staged)
    return mark


class FactMerger:
    """The micro-batch function of a fact stream: merge counted rows by key."""

    def __init__(self, store: TableStore, fact: str, key: str, mark: dt.datetime | None):
        self.store = store
        self.fact = fact
        self.key = key
        self.mark = mark

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counted = MG.counted_rows(batch, self.mark, target_is_empty=False)
        if counted.limit(1).count() == 0:
            return
        target = self.store.read(self.fact)
        self.store.write(self.fact, MG.merge_latest_wins(target, counted, self.key))


def start_merge_stream(store: TableStore, fact: str, key: str, fresh: DataFrame, checkpoint: str,
                       initial: Callable[[], DataFrame], available_now: bool = False) -> StreamingQuery:
    """Merge the streamed fact rows ``fresh`` into stored ``fact`` until the returned query is stopped."""
    mark = prepare_fact(store, fact, initial)
    writer = fresh.writeStream.foreachBatch(FactMerger(store, fact, key, mark)).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def merge_stream(store: TableStore, fact: str, key: str, fresh: DataFrame, checkpoint: str,
                 initial: Callable[[], DataFrame]) -> DataFrame:
    """Merge all streamed fact rows that are there now into stored ``fact``; return the stored fact."""
    start_merge_stream(store, fact, key, fresh, checkpoint, initial, available_now=True)
    return store.read(fact)


def streamed_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """The rows an append stream has committed so far."""
    return spark.read.parquet(output_path)


__all__ = ["read_arrivals", "append_stream", "start_merge_stream", "merge_stream", "prepare_fact", "stream_mark", "FactMerger",
           "streamed_rows"]
