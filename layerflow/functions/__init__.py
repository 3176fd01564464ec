"""Column expressions shared by the operators: typed parsing, masking, time parts.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation and never leaves the JVM.
"""

from layerflow.functions.numeric import parse_double_expr, parse_int_expr, try_cast_expr
from layerflow.functions.text import normal_symbol, partial_mask, sha256_hex, trim_white
from layerflow.functions.time import utc_date, utc_day, utc_month, utc_year

__all__ = [
    "normal_symbol",
    "parse_double_expr",
    "parse_int_expr",
    "partial_mask",
    "sha256_hex",
    "trim_white",
    "try_cast_expr",
    "utc_date",
    "utc_day",
    "utc_month",
    "utc_year",
]
