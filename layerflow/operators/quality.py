"""Data-quality rules evaluated in one pass.

A rule is ``{position, name, condition, severity}``; its condition is Spark SQL
that is **true for a bad row**, so a NULL condition is no violation.  All rules
of a table are counted by a single aggregate (``count(*)`` plus one
``count_if`` per rule), so a table costs one scan however many rules it has.
The table is registered as a temporary view under its own name first, which
lets a condition hold a subquery on the table itself; Catalyst turns such a
subquery into a semi join.

The report has one row per rule.  ``status`` is ``fail`` for a violated rule of
severity ``fail`` (any case), ``warn`` for any other violated rule and ``pass``
otherwise.  :func:`enforce` raises :class:`QualityGateError` naming the first
failed ``fail`` rule in position order, after every count is known.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One lock per view name: a check owns the temporary view named after its table
# until its counts are in, so concurrent checks of the same name never see each
# other's data.  Checks of different tables still run concurrently.
_VIEW_LOCKS: dict[str, threading.RLock] = {}
_VIEW_LOCKS_GUARD = threading.Lock()


def _view_lock(name: str) -> threading.RLock:
    with _VIEW_LOCKS_GUARD:
        return _VIEW_LOCKS.setdefault(name, threading.RLock())


def _is_temp_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary


@contextmanager
def table_view(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Make ``df`` visible as the temporary view ``name`` while a plan over it is built and run.

    Conditions may query the table by its own name; holding the name's lock
    keeps another thread's table from taking the view meanwhile. A view that the
    caller has under that name comes back afterwards.
    """
    spark = df.sparkSession
    with _view_lock(name):
        before = spark.table(name) if _is_temp_view(spark, name) else None
        spark.catalog.dropTempView(name)
        df.createOrReplaceTempView(name)
        try:
            yield spark.table(name)
        finally:
            spark.catalog.dropTempView(name)
            if before is not None:
                before.createOrReplaceTempView(name)


PRE_WRITE = "Pre-Write"
POST_WRITE = "Post-Write"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failed_rows", T.LongType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    position: int
    name: str
    condition: str
    severity: str


class QualityGateError(RuntimeError):
    """A rule of severity ``fail`` found bad rows; ``report`` holds every count."""

    def __init__(self, message: str, report: list[dict]):
        super().__init__(message)
        self.report = report


class EmptyTableError(ValueError):
    """A table to be checked is missing or has no rows."""


def rule_status(severity: str, failed_rows: int | None) -> str:
    if not failed_rows:
        return "pass"
    return "fail" if severity.strip().lower() == "fail" else "warn"


def load_rules(rules: DataFrame) -> dict[str, list[Rule]]:
    """Read a rules table (``table_name, position, rule_name, condition, severity``) by table.

    The rules table is configuration of fixed size, so it is collected once and
    kept on the driver; the data the rules run on never is.
    """
    by_table: dict[str, list[Rule]] = {}
    rows = rules.select("table_name", "position", "rule_name", "condition", "severity").collect()
    for row in rows:
        by_table.setdefault(row["table_name"], []).append(
            Rule(int(row["position"]), row["rule_name"], row["condition"], row["severity"])
        )
    for table_rules in by_table.values():
        table_rules.sort(key=lambda r: r.position)
    return by_table


def rules_from_dicts(items: Iterable[dict]) -> list[Rule]:
    """Build rules from ``{name, condition, severity}`` mappings, numbered in list order."""
    return [
        Rule(int(item.get("position", i + 1)), item["name"], item["condition"], item.get("severity", "warn"))
        for i, item in enumerate(items)
    ]


def count_violations(
    df: DataFrame | None,
    table_name: str,
    rules: Sequence[Rule],
    stage: str = PRE_WRITE,
    allow_empty: bool = False,
) -> list[dict]:
    """Count each rule's bad rows and the table's rows in one aggregate action.

    Raises :class:`EmptyTableError` for a missing or empty table, even with no
    rules, unless ``allow_empty`` (a micro-batch may be empty).
    """
    if df is None:
        raise EmptyTableError(f"{table_name}: no table to check")
    with table_view(df, table_name) as view:
        aggregates = [F.count(F.lit(1)).alias("total_rows")]
        aggregates += [F.count_if(F.expr(rule.condition)).alias(f"rule_{i}") for i, rule in enumerate(rules)]
        counts = view.agg(*aggregates).first()
    total = int(counts["total_rows"])
    if total == 0 and not allow_empty:
        raise EmptyTableError(f"{table_name}: the table is empty ({stage})")
    report = []
    for i, rule in enumerate(rules):
        failed = int(counts[f"rule_{i}"] or 0)
        report.append(
            {
                "table_name": table_name,
                "stage": stage,
                "position": rule.position,
                "rule_name": rule.name,
                "severity": rule.severity,
                "failed_rows": failed,
                "total_rows": total,
                "status": rule_status(rule.severity, failed),
            }
        )
    return report


def enforce(report: Sequence[dict]) -> None:
    """Raise :class:`QualityGateError` naming the first failed ``fail`` rule, if any."""
    for row in sorted(report, key=lambda r: (r["stage"], r["position"])):
        if row["status"] == "fail":
            raise QualityGateError(
                f"{row['table_name']} {row['stage']}: rule {row['position']} '{row['rule_name']}' "
                f"failed on {row['failed_rows']} of {row['total_rows']} rows",
                list(report),
            )


def run_validations(
    df: DataFrame | None, table_name: str, rules: Sequence[Rule], stage: str = PRE_WRITE
) -> list[dict]:
    """Count every rule, then raise if a ``fail`` rule has bad rows; return the report."""
    report = count_violations(df, table_name, rules, stage)
    enforce(report)
    return report


def report_frame(spark: SparkSession, report: Sequence[dict]) -> DataFrame:
    """The report rows (one per rule, bounded by the rule count) as a DataFrame."""
    return spark.createDataFrame([tuple(r[f.name] for f in REPORT_SCHEMA.fields) for r in report], REPORT_SCHEMA)
