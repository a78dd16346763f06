"""Join helpers: broadcast a side only after proving its size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Return ``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check runs a bounded count (``limit(max_rows + 1)``), so it reads at
    most ``max_rows + 1`` rows.  Above the bound the join falls back to a
    shuffle join that AQE may still convert at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
