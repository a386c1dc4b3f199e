"""Join helpers that broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.session import reliable_checkpoint


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    At most ``max_rows + 1`` rows are materialised in the checkpoint folder and counted, so a
    derived side (an aggregate, a filtered lookup) is computed once for the count and the
    join, and no cache is left behind.  Past the bound the join stays a shuffle join, which
    adaptive execution may still turn into a broadcast from measured sizes.
    """
    head = reliable_checkpoint(df.limit(max_rows + 1))
    if head.count() <= max_rows:
        return F.broadcast(head)
    return df
