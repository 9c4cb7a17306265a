"""Period-over-period comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def lag_by_period(
    measure: str, keys: Sequence[str], period: Column, periods: int = 1
) -> Column:
    """Return the same key's ``measure`` from exactly ``periods`` earlier. Rows must be unique by key and period.

    ``period`` is a consecutive integer index. Unlike ``lag``, this returns null for a missing period instead
    of falling back to an older row. Window partitions are bounded by the number of periods.
    """
    return F.max(measure).over(
        Window.partitionBy(*keys).orderBy(period).rangeBetween(-periods, -periods)
    )
