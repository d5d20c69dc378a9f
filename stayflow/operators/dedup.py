"""Latest row per key, computed as an aggregate.

The latest row of each key is the maximum of a struct whose leading fields
are the ordering columns. As an aggregate it is combined map-side: each
task reduces its rows to one per key before the shuffle, so a key holding a
large share of all rows (a placeholder id, say) costs one row per task in
the exchange instead of landing whole in one reducer, as a window over that
key would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROW = "__latest_row"


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Ties are broken by the following ordering columns; rows equal in all of
    them are assumed identical. ``columns`` (default: all others) are
    carried along. Output columns: key columns, then ``order_by`` and
    ``columns`` in the given order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    carried = [c for c in (columns if columns is not None else df.columns)
               if c not in keys and c not in order_by]
    row = F.struct(*[F.col(c) for c in [*order_by, *carried]])
    out = df.groupBy(*keys).agg(F.max(row).alias(_ROW))
    return out.select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in [*order_by, *carried]])
