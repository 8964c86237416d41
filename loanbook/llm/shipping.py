"""Making this library importable in Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

import loanbook


def ship_library(spark: SparkSession) -> None:
    """Send the package's source to the executors once per application, through Spark's own file distribution."""
    _ship(spark.sparkContext.applicationId)


@lru_cache(maxsize=None)
def _ship(application: str) -> None:
    package = Path(loanbook.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="loanbook-source-"), "loanbook_source.zip")
    with zipfile.ZipFile(archive, "w") as target:
        for source in sorted(package.rglob("*.py")):
            target.write(source, source.relative_to(package.parent))
    SparkSession.active().sparkContext.addPyFile(archive)
