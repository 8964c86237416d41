"""Load-time literals.

Load times are wall-clock timestamps without a zone (``timestamp_ntz``). A
Python ``datetime`` passed to ``F.lit`` becomes a zoned timestamp read in the
Python process's zone, and comparing it with a zone-free column converts it
again in the session's zone, so on a cluster whose zones differ the instant
moves. Writing the literal as text and casting it keeps the wall-clock value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    """``value`` as a ``timestamp_ntz`` literal with the same wall-clock time."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
