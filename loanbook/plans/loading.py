"""Loading delivered CSV files into the raw tables.

A load parses every non-header line of the files not loaded before, gives
lines without an id a new unused one, stamps the load time and appends the
accepted rows to the raw table. Rejected lines go to a quarantine table with
their file name and line number, and the names of the loaded files go to a
ledger. The three are committed together, so a load that stops half way leaves
no trace and a rerun skips exactly the files already loaded.

The raw tables as first delivered are never rewritten: rows that loads append
are kept in the warehouse, and ``grown`` reads both as one table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.schemas import RAW_KEYS, RAW_SCHEMAS
from loanbook.sources import csv_lines as CSV
from loanbook.sources.store import TableStore


@dataclass(frozen=True)
class Feed:
    """The delivered files of one raw table, and the tables that loads keep."""
    table: str
    lines: str

    @property
    def key(self) -> str:
        return RAW_KEYS[self.table]

    @property
    def fields(self) -> list:
        return [f for f in RAW_SCHEMAS[self.table].fields if f.name != "loaded_at"]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def loaded(self) -> str:
        return f"{self.table}_loaded"

    @property
    def rejects(self) -> str:
        return f"{self.table}_rejects"

    @property
    def ledger(self) -> str:
        return f"{self.table}_files"


LOANS = Feed("raw_loans", "loan_csv_lines")
PAYMENTS = Feed("raw_payments", "payment_csv_lines")
FEEDS = {feed.table: feed for feed in (LOANS, PAYMENTS)}


@dataclass
class CsvLoadPlan:
    """What one load would write: raw rows with their file and line, the id assignment and rejected lines."""
    accepted: DataFrame
    ids: DataFrame
    rejects: DataFrame


def plan_csv_load(parsed: DataFrame, existing: DataFrame, load_time: dt.datetime, feed: Feed = LOANS) -> CsvLoadPlan:
    """Sort ``parsed`` lines into rows and rejects, and assign ids that are unused in ``existing`` rows.

    Of these, the one with the greatest id is enough.
    """
    accepted = parsed.where(F.col("accepted")).drop("accepted", "line")
    with_ids = CSV.assign_ids(accepted, existing.select(feed.key), feed.key)
    return CsvLoadPlan(
        accepted=CSV.stamped_rows(with_ids, feed.columns, load_time),
        ids=with_ids.select("file_name", "line_number", feed.key, "assigned"),
        rejects=CSV.rejected_lines(parsed),
    )


def unloaded_lines(store: TableStore, lines: DataFrame, feed: Feed) -> DataFrame:
    """Lines of files that no committed load has taken yet."""
    ledger = store.read_all(feed.ledger)
    if ledger is None:
        return lines
    return lines.join(ledger.select("file_name"), "file_name", "left_anti")


def grown(store: TableStore, name: str, delivered: DataFrame) -> DataFrame:
    """Raw table ``name``: its rows as first delivered and all that loads have appended."""
    appended = store.read_all(FEEDS[name].loaded) if name in FEEDS else None
    return delivered if appended is None else delivered.unionByName(appended.select(*delivered.columns))


def stage_csv_load(store: TableStore, lines: DataFrame, existing: DataFrame, load_time: dt.datetime,
                   feed: Feed) -> dict[str, tuple[str, int]]:
    """Write what the new files of ``lines`` hold as uncommitted versions: rows, rejects and the file ledger.

    ``existing`` is the raw table so far, or its greatest id alone. The lines are
    parsed once and written; the ids, the rows and the rejects are then taken
    from that.
    """
    fresh = unloaded_lines(store, lines, feed)
    parsed = store.stage_and_read(f"{feed.table}_parsed", CSV.parse_lines(fresh, feed.fields))
    plan = plan_csv_load(parsed, existing, load_time, feed)
    return {
        feed.loaded: store.stage(feed.loaded, plan.accepted),
        feed.rejects: store.stage(feed.rejects, plan.rejects),
        feed.ledger: store.stage(feed.ledger, fresh.select("file_name").distinct()),
    }


def load_csv(store: TableStore, lines: DataFrame, delivered: DataFrame, load_time: dt.datetime, feed: Feed = LOANS) -> DataFrame:
    """Load the files of ``lines`` not yet loaded; return the rows this load appended to the raw table."""
    staged = stage_csv_load(store, lines, grown(store, feed.table, delivered), load_time, feed)
    store.commit(staged)
    return store.read_version(feed.loaded, staged[feed.loaded][0]).select(*delivered.columns)
