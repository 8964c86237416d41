"""Writing intermediate tables to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanbook.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back, which ends its lineage."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
