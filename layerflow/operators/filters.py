"""Row filters of the refined layer.

Each filter ANDs its columns and drops a row whenever a tested value is NULL.
Dropped rows are neither kept nor counted here; :mod:`layerflow.plans.audits`
keeps them with a reason when a quarantine is wanted.  All predicates are
plain comparisons, so Catalyst merges them and pushes them to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.operators.columns import as_names, require_columns


def not_null_condition(names: Sequence[str]) -> Column:
    return _all([F.col(n).isNotNull() for n in names])


def not_empty_condition(names: Sequence[str]) -> Column:
    # Compared as text, so a number column never makes the comparison raise.
    return _all([F.col(n).cast("string") != F.lit("") for n in names])


def allowed_condition(df: DataFrame, column: str, values: Sequence[object]) -> Column:
    """``column IN values``; a text column is compared as text, so ``'a'`` never raises."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, T.StringType):
        return F.col(column).isin([str(v) for v in values])
    if all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values):
        return F.col(column).isin(list(values))
    return F.col(column).cast("string").isin([str(v) for v in values])


def _all(conditions: list[Column]) -> Column:
    result = F.lit(True)
    for cond in conditions:
        result = result & cond
    return result


def filter_not_null(df: DataFrame, columns: Iterable[str] | str, *more: str) -> DataFrame:
    """Keep rows with no NULL in the columns; NaN is a value and stays."""
    names = as_names(columns, *more)
    require_columns(df, names)
    return df.where(not_null_condition(names))


def filter_not_empty(df: DataFrame, columns: Iterable[str] | str, *more: str) -> DataFrame:
    """Drop rows whose value is ``''`` or NULL; no trimming, so ``' '`` stays."""
    names = as_names(columns, *more)
    require_columns(df, names)
    return df.where(not_empty_condition(names))


def filter_allowed_values(
    df: DataFrame, column_rules: Mapping[str, Sequence[object] | None] | None = None, **more_rules
) -> DataFrame:
    """Keep rows whose value is in each column's allow-list.

    An empty or ``None`` list means no filter on that column.
    """
    rules = dict(column_rules or {})
    rules.update(more_rules)
    require_columns(df, list(rules))
    conditions = [allowed_condition(df, c, v) for c, v in rules.items() if v]
    return df.where(_all(conditions)) if conditions else df


def filter_positive(df: DataFrame, columns: Iterable[str] | str) -> DataFrame:
    """Keep rows where every column is strictly above 0 (NaN compares above every number)."""
    names = as_names(columns)
    require_columns(df, names)
    return df.where(_all([F.col(n) > 0 for n in names]))


def filter_within_reference(df: DataFrame, columns: Iterable[str] | str, reference_column: str) -> DataFrame:
    """Keep rows where every column is at most ``reference_column`` of the same row."""
    names = as_names(columns)
    require_columns(df, names + [reference_column])
    return df.where(_all([F.col(n) <= F.col(reference_column) for n in names]))
