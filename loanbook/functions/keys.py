"""Surrogate keys for dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL part, so that NULL and '' hash differently.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, joined with '-'."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_PART))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))
