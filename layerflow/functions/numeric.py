"""Lenient numeric parsing that never raises, whatever the ANSI setting.

Spark 4 runs with ANSI mode on, where a plain ``cast`` of ``'abc'`` or of an
out-of-range value throws.  The loads this library reads are dirty, so every
conversion here uses ``try_cast`` and turns what does not fit into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text of the form: optional sign, digits, a point, digits ('10.1', '-.5', '10.', '.').
_FRACTION_TEXT = r"^[+-]?[0-9]*\.[0-9]*$"
# A whole number: optional sign, then digits ('+7', '-12').
_WHOLE_TEXT = r"^[+-]?[0-9]+$"

_INTEGRAL_TARGETS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _as_type(target: str | T.DataType) -> T.DataType:
    if isinstance(target, T.DataType):
        return target
    return T._parse_datatype_string(target)


def parse_int_expr(col: Column, source_type: T.DataType, target: str = "int") -> Column:
    """Truncate toward zero into an integer type; junk, overflow, NaN and infinity give NULL.

    Text is trimmed first.  Text with a fractional part keeps its sign and the
    digits before the point, so ``'10.1'`` and ``'10.'`` give 10, ``'-10.9'``
    gives -10 and ``'.5'`` gives 0.  Any other text must be a whole number
    (``'+7'`` gives 7; ``'1e3'`` and ``'10.1x'`` give NULL).
    """
    if isinstance(source_type, T.StringType):
        text = F.trim(col)
        sign = F.regexp_extract(text, r"^([+-]?)", 1)
        digits = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
        whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
        return F.when(text.rlike(_FRACTION_TEXT), whole.try_cast(target)).when(
            text.rlike(_WHOLE_TEXT), text.try_cast(target)
        )
    # Numbers: try_cast truncates toward zero and gives NULL on overflow, NaN and infinity.
    return col.try_cast(target)


def parse_double_expr(col: Column, source_type: T.DataType) -> Column:
    """Read a value as a double; text is trimmed, and text that is no number gives NULL."""
    if isinstance(source_type, T.StringType):
        return F.trim(col).try_cast("double")
    return col.try_cast("double")


def try_cast_expr(col: Column, source_type: T.DataType, target: str | T.DataType) -> Column:
    """Cast to any Spark type without raising.

    Integer targets truncate like :func:`parse_int_expr`; a timestamp cast to a
    date takes the UTC calendar date, independent of the session time zone.
    """
    from layerflow.functions.time import utc_date

    target_type = _as_type(target)
    if isinstance(target_type, _INTEGRAL_TARGETS):
        return parse_int_expr(col, source_type, target_type.simpleString())
    if isinstance(target_type, T.DateType) and isinstance(
        source_type, (T.TimestampType, T.TimestampNTZType)
    ):
        if isinstance(source_type, T.TimestampType):
            return utc_date(col)
        return F.to_date(col)
    if isinstance(target_type, (T.DoubleType, T.FloatType)) and isinstance(source_type, T.StringType):
        return F.trim(col).try_cast(target_type)
    return col.try_cast(target_type)
