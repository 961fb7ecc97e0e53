"""Join helpers: broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One row per minute over four years is about 2.1 million rows of a timestamp,
# a double and a boolean (about 50 MB): still fine to ship to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Above the bound the frame is returned unmarked and the planner uses a
    shuffle join (with adaptive skew handling).  Pass a materialised frame
    (a table or a checkpoint) so the count does not recompute it.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
