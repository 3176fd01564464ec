"""Column operators: typing, renaming, recoding, rounding, masking, selecting.

Every operator is a pure ``DataFrame -> DataFrame`` function, usable with
``df.transform(op, ...)``.  Operators that name columns raise ``ValueError`` when
a name is not a column (names are case-sensitive), except :func:`drop_columns`.
Several columns are changed in one ``withColumns`` so the plan stays a single
projection.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.functions.numeric import parse_double_expr, parse_int_expr, try_cast_expr
from layerflow.functions.text import partial_mask, sha256_hex


def as_names(columns: Iterable[str] | str | None, *more: str) -> list[str]:
    """Accept one name, a list of names, or several names as separate arguments."""
    names: list[str] = []
    if columns is None:
        pass
    elif isinstance(columns, str):
        names.append(columns)
    else:
        names.extend(columns)
    names.extend(more)
    return names


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``ValueError`` listing every name in ``names`` that is not a column of ``df``."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"columns not found: {', '.join(missing)}; available: {', '.join(df.columns)}")


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def parse_int(df: DataFrame, columns: Iterable[str] | str, *more: str) -> DataFrame:
    """Cast columns in place to 32-bit int, truncating toward zero; junk and overflow give NULL."""
    names = as_names(columns, *more)
    require_columns(df, names)
    types = _types(df)
    return df.withColumns({n: parse_int_expr(F.col(n), types[n]) for n in names})


def parse_float(df: DataFrame, columns: Iterable[str] | str, *more: str) -> DataFrame:
    """Cast columns in place to double; text that is no number gives NULL."""
    names = as_names(columns, *more)
    require_columns(df, names)
    types = _types(df)
    return df.withColumns({n: parse_double_expr(F.col(n), types[n]) for n in names})


def rename_columns(df: DataFrame, rename_mapping: Mapping[str, str]) -> DataFrame:
    """Rename one by one in mapping order, so chains are followed and swaps are impossible.

    Every old name that is absent when its turn comes is collected, and one
    ``ValueError`` lists them all.
    """
    names = list(df.columns)
    missing: list[str] = []
    for old, new in rename_mapping.items():
        if old in names:
            names = [new if n == old else n for n in names]
        else:
            missing.append(old)
    if missing:
        raise ValueError(f"cannot rename missing columns: {', '.join(missing)}")
    return df.toDF(*names)


def map_values(
    df: DataFrame,
    column: str,
    mapping_dict: Mapping[object, object],
    default: object = None,
) -> DataFrame:
    """Recode a column in place by exact match.

    Unmatched values, NULL and values mapped to NULL all become ``default`` (or
    NULL without one); the old value is never kept.  With a text default the
    mapped values are compared and returned as text.
    """
    require_columns(df, [column])
    source_type = _types(df)[column]
    text_result = isinstance(default, str) or any(isinstance(v, str) for v in mapping_dict.values())
    fallback = F.lit(default)
    if text_result:
        fallback = F.lit(None if default is None else str(default)).cast("string")
    if not mapping_dict:
        return df.withColumn(column, fallback)
    entries: list[Column] = []
    for key, value in mapping_dict.items():
        cast = F.lit(key).try_cast(source_type)
        # A key that the column's type cannot hold unchanged can match nothing.
        same = cast.cast("string") == F.lit(key) if isinstance(key, str) else cast.try_cast("double") == F.lit(key).try_cast("double")
        result = F.lit(None if value is None else (str(value) if text_result else value))
        entries.append(F.struct(F.when(same, cast).alias("key"), result.alias("value")))
    held = F.map_from_entries(F.filter(F.array(*entries), lambda entry: entry.key.isNotNull()))
    recoded = F.try_element_at(held, F.col(column))
    return df.withColumn(column, F.coalesce(recoded, fallback))


def round_columns(df: DataFrame, columns: Iterable[str] | str, decimals: int = 2) -> DataFrame:
    """Round columns in place, ties away from zero (``round``, not banker's ``bround``)."""
    names = as_names(columns)
    require_columns(df, names)
    return df.withColumns({n: F.round(F.col(n), decimals) for n in names})


def mask_columns(
    df: DataFrame,
    columns: Iterable[str] | str,
    method: str = "hash",
    visible_chars: int = 1,
    mask_char: str = "*",
) -> DataFrame:
    """Add ``<column>_masked`` beside each column; the clear column stays.

    ``method="hash"`` gives the hex SHA-256, ``method="partial"`` shows the
    first ``visible_chars`` characters and masks the rest.  Drop the clear
    columns with :func:`drop_columns` when the result leaves the trusted zone.
    """
    names = as_names(columns)
    require_columns(df, names)
    if method == "hash":
        exprs = {f"{n}_masked": sha256_hex(F.col(n)) for n in names}
    elif method == "partial":
        exprs = {f"{n}_masked": partial_mask(F.col(n), visible_chars, mask_char) for n in names}
    else:
        raise ValueError(f"unknown masking method {method!r}; use 'hash' or 'partial'")
    return df.withColumns(exprs)


def mask_hash(df: DataFrame, columns: Iterable[str] | str) -> DataFrame:
    """Add ``<column>_masked`` holding the SHA-256 hex of each column."""
    return mask_columns(df, columns, method="hash")


def mask_partial(
    df: DataFrame, columns: Iterable[str] | str, visible_chars: int = 1, mask_char: str = "*"
) -> DataFrame:
    """Add ``<column>_masked`` showing only the first ``visible_chars`` characters."""
    return mask_columns(df, columns, "partial", visible_chars, mask_char)


def timestamp_literal(as_of: _dt.datetime | None) -> Column:
    """A fixed instant as a timestamp literal, or the query start time when ``None``."""
    if as_of is None:
        return F.current_timestamp()
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    micros = int(as_of.timestamp()) * 1_000_000 + as_of.microsecond
    return F.timestamp_micros(F.lit(micros))


def stamp_ingestion(df: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Set ``ingestion_date`` to the job's as-of time on every row, replacing any value."""
    return df.withColumn("ingestion_date", timestamp_literal(as_of))


def retain_columns(df: DataFrame, columns: Sequence[str] | None, strict: bool = True) -> DataFrame:
    """Select columns in the given order.

    With ``strict`` every missing name is listed in one ``ValueError``; without
    it, an empty or absent list keeps every column.
    """
    names = list(columns or [])
    if not strict and not names:
        return df
    if strict:
        require_columns(df, names)
    return df.select(*names)


def drop_columns(df: DataFrame, columns: Iterable[str] | str | None = None) -> DataFrame:
    """Drop columns by exact name; names that are not columns are ignored, none drops nothing."""
    present = set(df.columns)
    return df.drop(*[n for n in as_names(columns) if n in present])


def cast_columns(df: DataFrame, cast_mapping: Mapping[str, str | T.DataType]) -> DataFrame:
    """Cast columns in place to any Spark type; what cannot be converted becomes NULL."""
    require_columns(df, list(cast_mapping))
    types = _types(df)
    return df.withColumns(
        {n: try_cast_expr(F.col(n), types[n], target) for n, target in cast_mapping.items()}
    )
