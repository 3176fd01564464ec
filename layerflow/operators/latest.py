"""Latest version per key, as an aggregate rather than a window.

``max(struct(order..., rest...))`` per key picks the row whose ordering fields
are largest, comparing field by field with NULL lowest; the remaining columns
break any tie, so the result is deterministic and exact repeats count once.
Being an aggregate, it combines map-side before the shuffle, so a key holding
a third of all rows is reduced in every task instead of being sent whole to
one (a ``row_number`` window would do that).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.operators.columns import require_columns


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order_by`` values, NULLs lowest.

    Columns keep their names and order.  Remaining columns, in table order,
    decide ties that ``order_by`` leaves open.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = list(order_by)
    require_columns(df, keys + order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [
        F.col(c).alias(f"_r{i}") for i, c in enumerate(rest)
    ]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    out = {c: F.col(f"_best._o{i}") for i, c in enumerate(order)}
    out.update({c: F.col(f"_best._r{i}") for i, c in enumerate(rest)})
    return best.select(*[F.col(c) if c in keys else out[c].alias(c) for c in df.columns])
