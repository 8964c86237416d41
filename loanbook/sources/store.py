"""Versioned Parquet tables with all-or-nothing commits.

Plain Parquet cannot be overwritten while it is being read, and an overwrite
that fails half way leaves nothing readable. Each write therefore goes to a
new folder ``<root>/<table>/v=<version>``, and a version becomes visible only
when a commit record naming it is appended to ``<root>/_commits``. A build
that writes many tables commits them together in one record file, so readers
see either all of the new tables or none of them.

Append-only tables (such as loaded CSV batches) keep every committed version,
and ``read_all`` reads them together.

``merge`` writes only the rows that change. The new version then names the last
whole one, the key and every change since, as ``<version>+<key>=<change>,...``,
and reading it puts the changes over the whole version's rows. A table that is
written again is whole.

``extend`` writes only rows that come on top. The new version then names every
folder that holds its rows, as ``<version>&<version>``.

The commit log is a small Parquet table (one row per table per commit); the
Spark driver only ever reads that log, never table data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from loanbook.functions.times import ntz_literal
from loanbook.operators.merge import latest_per_key, upsert

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


class TableMoved(RuntimeError):
    """Another writer committed a table after this store object last looked."""


class TableStore:
    """Tables under ``root`` (any Hadoop-compatible path shared by the cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, tuple[str, int]] | None = None

    # -- paths -----------------------------------------------------------
    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v={version}"

    @staticmethod
    def new_version() -> str:
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{now}-{uuid.uuid4().hex[:8]}"

    # -- reading ---------------------------------------------------------
    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits_path())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current_versions(self) -> dict[str, tuple[str, int]]:
        """Latest committed version and row count of each table.

        The commit log is read once per store object; this object's own
        commits then update the map it keeps.
        """
        if self._versions is None:
            log = self.commits()
            if log is None:
                return {}
            latest = (log.groupBy("table_name")
                      .agg(F.max_by(F.struct("version", "row_count"), F.struct("committed_at", "version")).alias("v"))
                      .collect())
            self._versions = {r["table_name"]: (r["v"]["version"], r["v"]["row_count"]) for r in latest}
        return dict(self._versions)

    def exists(self, table: str) -> bool:
        return table in self.current_versions()

    def read(self, table: str) -> DataFrame:
        versions = self.current_versions()
        if table not in versions:
            raise KeyError(f"table {table} has no committed version under {self.root}")
        return self.read_version(table, versions[table][0])

    def read_version(self, table: str, version: str) -> DataFrame:
        """One version of a table, committed or not."""
        whole, _, merged = version.partition("+")
        rows = self.spark.read.parquet(*[self.version_path(table, part) for part in whole.split("&")])
        if not merged:
            return rows
        key, _, changes = merged.partition("=")
        # Read from the table's folder, each row has its change as column v; later ones have greater names.
        changed = (self.spark.read.option("basePath", f"{self.root}/{table}")
                   .parquet(*[self.version_path(table, change) for change in changes.split(",")]))
        newest = latest_per_key(changed.where(F.col(key).isNotNull()), key, "v")
        return upsert(rows, newest.unionByName(changed.where(F.col(key).isNull())), key)

    def read_all(self, table: str) -> DataFrame | None:
        """Every committed version of an append-only table, as one table."""
        log = self.commits()
        if log is None:
            return None
        versions = [r["version"] for r in log.where(F.col("table_name") == table).select("version").distinct().collect()]
        if not versions:
            return None
        return self.spark.read.parquet(*[self.version_path(table, v) for v in sorted(versions)])

    def row_count(self, table: str) -> int:
        return self.current_versions()[table][1]

    # -- writing ---------------------------------------------------------
    def stage(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> tuple[str, int]:
        """Write ``df`` as an uncommitted version; return (version, rows written).

        The row count is observed while the rows are written, so the table's
        lineage is computed exactly once and no second job is needed.
        """
        version = self.new_version()
        path = self.version_path(table, version)
        seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return version, int(seen.get["rows"])

    def extend(self, table: str, rows: DataFrame) -> tuple[str, int]:
        """Stage the table's current version with ``rows`` added, of which only ``rows`` are written; return (version, its rows)."""
        version, count = self.current_versions()[table]
        if "+" in version:
            raise ValueError(f"table {table} holds merged changes and must be written whole before it is extended")
        added, more = self.stage(table, rows)
        return f"{version}&{added}", count + more

    def stage_and_read(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` written as an uncommitted version and read back, so that it is computed once."""
        return self.read_version(table, self.stage(table, df)[0])

    def commit(self, staged: dict[str, tuple[str, int]]) -> None:
        """Make staged versions visible together, in one commit record file.

        The log is read again first, so that a table another writer has moved
        on since this object read it isn't replaced by one built on old rows.
        """
        if not staged:
            return
        known, self._versions = self._versions, None
        if known is not None:
            versions = self.current_versions()
            moved = sorted(name for name in staged if versions.get(name) != known.get(name))
            if moved:
                raise TableMoved(f"committed by another writer in the meantime: {', '.join(moved)}")
        now = ntz_literal(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        # Literals, as rows made in Python would start Python workers for every commit.
        records = [F.struct(F.lit(name).alias("table_name"), F.lit(version).alias("version"),
                            F.lit(int(count)).cast("long").alias("row_count"), now.alias("committed_at"))
                   for name, (version, count) in staged.items()]
        versions = self.current_versions()
        (self.spark.range(1, numPartitions=1).select(F.inline(F.array(*records)))
         .write.mode("append").parquet(self._commits_path()))
        versions.update(staged)
        self._versions = versions

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write and commit one table, replacing its previous version; return rows."""
        version, rows = self.stage(table, df, partition_by)
        self.commit({table: (version, rows)})
        return rows

    def merge(self, table: str, rows: DataFrame, key: str, is_new: str) -> tuple[int, int]:
        """Replace the table's rows that share a key with ``rows`` and add the others; return rows written and added.

        ``rows`` has one row per key, and its column ``is_new``, which isn't
        written, marks those that replace none. Only ``rows`` are written.
        """
        version, count = self.current_versions()[table]
        change = self.new_version()
        seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        (rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col(is_new)).alias("added")).drop(is_new)
         .write.mode("errorifexists").parquet(self.version_path(table, change)))
        written, added = int(seen.get["rows"]), int(seen.get["added"])
        self.commit({table: (f"{version},{change}" if "+" in version else f"{version}+{key}={change}", count + added)})
        return written, added
