"""Jobs: apply steps, run a table through check-write-check, refresh every layer.

A table job builds its table as one lazy plan, counts all its rules in one
aggregate, stops before writing when a ``fail`` rule has bad rows (so the
previous output stays), replaces the date-partitioned table, reads it back and
counts the same rules again on what was stored.  That is three actions per
table.  Curated tables are persisted for the pre-write check and the write,
since they sit behind shuffles; they are per-client or per-symbol aggregates,
far smaller than the fact tables.  Parsed and refined tables are narrow plans
over a scan, cheaper to recompute than to keep.

The warehouse layout is ``<warehouse>/<layer>/<table>``.  Raw sources are read
from a folder of ``<name>.parquet`` files.
"""

from __future__ import annotations

import datetime as _dt
import inspect
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.quality import (
    POST_WRITE,
    PRE_WRITE,
    EmptyTableError,
    QualityGateError,
    Rule,
    count_violations,
    enforce,
    load_rules,
    report_frame,
    rules_from_dicts,
)
from layerflow.plans import layers, marts
from layerflow.sources.schemas import RULES_TABLE, read_source
from layerflow.sources.storage import dealt_by, new_run_dir, only_day, read_partitioned, read_table, write_partitioned

# As-of time stamped on layer tables by the ready-made table queries: the end of
# the 30-day load window, fixed so that reruns give identical tables.
DEFAULT_AS_OF = _dt.datetime(2026, 10, 31, tzinfo=_dt.timezone.utc)

Step = tuple[object, object] | Callable[[DataFrame], DataFrame]


def apply_steps(df: DataFrame, steps: Iterable[Step] | None, as_of: _dt.datetime | None = None) -> DataFrame:
    """Apply declared steps in order; no steps is the identity.

    A step is a callable, or ``(operator, args)`` where the operator is a
    callable or a name from :data:`layerflow.plans.layers.STEP_FUNCTIONS`.
    A list or tuple of args is positional, a mapping is keywords, a scalar is
    one argument and ``None`` none.  Operators that take ``as_of`` receive the
    job's as-of time unless the step sets it.
    """
    for step in steps or []:
        if callable(step):
            df = step(df)
            continue
        op, args = step
        fn = layers.STEP_FUNCTIONS[op] if isinstance(op, str) else op
        if not callable(fn):
            raise ValueError(f"unknown step {op!r}")
        if args is None:
            positional, keywords = [], {}
        elif isinstance(args, Mapping):
            positional, keywords = [], dict(args)
        elif isinstance(args, (list, tuple)):
            positional, keywords = list(args), {}
        else:
            positional, keywords = [args], {}
        if "as_of" in inspect.signature(fn).parameters and "as_of" not in keywords:
            keywords["as_of"] = as_of
        df = fn(df, *positional, **keywords)
    return df


def custom_transform(base: DataFrame, transform: Callable[..., DataFrame], **side_tables: DataFrame) -> DataFrame:
    """Run a user's multi-input transform over a base table and named side tables."""
    return transform(base, **side_tables)


@dataclass(frozen=True)
class LayerTable:
    """A table of the layered warehouse: its layer, inputs and how to build it."""

    name: str
    layer: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]


def _parsed(name: str) -> LayerTable:
    return LayerTable(
        name, "parsed", (layers.PARSED_SOURCE[name],),
        lambda source, as_of: layers.parsed_frame(name, source, as_of),
    )


def _refined(name: str) -> LayerTable:
    return LayerTable(
        name, "refined", (layers.REFINED_INPUT[name],),
        lambda parsed, as_of: layers.refined_frame(name, parsed),
    )


LAYER_TABLES: dict[str, LayerTable] = {
    t.name: t
    for t in [
        _parsed("parsed_clients"),
        _parsed("parsed_collaterals"),
        _parsed("parsed_credits"),
        _parsed("parsed_market"),
        _refined("refined_clients"),
        _refined("refined_collaterals"),
        _refined("refined_credits"),
        _refined("refined_market"),
        LayerTable("client_summary", "curated", ("refined_clients",), lambda c, as_of: marts.client_summary(c)),
        LayerTable(
            "collaterals_summary", "curated", ("refined_collaterals",),
            lambda c, as_of: marts.collaterals_summary(c),
        ),
        LayerTable("credits_summary", "curated", ("refined_credits",), lambda c, as_of: marts.credits_summary(c)),
        LayerTable("market_insights", "curated", ("refined_market",), lambda m, as_of: marts.market_insights(m)),
        LayerTable(
            "credit_portfolio", "curated", ("refined_credits", "refined_clients", "refined_collaterals"),
            lambda credits, clients, collaterals, as_of: marts.credit_portfolio(credits, clients, collaterals),
        ),
        _parsed("parsed_credit_feed"),
    ]
}

# Dependency order of a full refresh: the thirteen tables of the four sources.
REFRESH_ORDER = [
    "parsed_clients", "parsed_collaterals", "parsed_credits", "parsed_market",
    "refined_clients", "refined_collaterals", "refined_credits", "refined_market",
    "client_summary", "collaterals_summary", "credits_summary", "market_insights", "credit_portfolio",
]


Tables = Mapping[str, LayerTable]


def declare_table(spec: Mapping[str, object]) -> LayerTable:
    """A table from plain data: ``name``, ``layer``, ``inputs``, and ``steps`` or a ``transform``.

    Steps apply to the only input, as :func:`apply_steps` does; a transform takes all inputs in
    order. An input that names no declared table is a source. Steps are checked at once.
    """
    steps, transform = list(spec.get("steps") or []), spec.get("transform")
    for step in steps:
        if not callable(step) and isinstance(step[0], str) and step[0] not in layers.STEP_FUNCTIONS:
            raise ValueError(f"{spec['name']}: unknown step {step[0]!r}")

    def build(*args: object) -> DataFrame:
        *inputs, as_of = args
        return apply_steps(transform(*inputs) if transform else inputs[0], steps, as_of)

    return LayerTable(spec["name"], spec["layer"], tuple(spec["inputs"]), build)


def run_declared_tables(
    spark: SparkSession,
    specs: Sequence[Mapping[str, object]],
    source_dir: str,
    warehouse: str,
    as_of: _dt.datetime | None = DEFAULT_AS_OF,
) -> list[dict]:
    """Build tables declared as plain data, each after its inputs, with the checks of :func:`refresh`.

    Each declaration may carry ``rules``, a list of ``{name, condition, severity}``. The order
    of the declarations doesn't matter; tables that wait for each other raise.
    """
    tables = {spec["name"]: declare_table(spec) for spec in specs}
    rules = {spec["name"]: rules_from_dicts(spec.get("rules") or []) for spec in specs}
    order: list[str] = []
    while len(order) < len(tables):
        ready = [n for n in tables if n not in order and all(i in order or i not in tables for i in tables[n].inputs)]
        if not ready:
            raise ValueError(f"tables wait for each other: {', '.join(sorted(set(tables) - set(order)))}")
        order += ready
    return refresh(spark, source_dir, warehouse, order, as_of, rules, tables=tables)


def table_path(warehouse: str, name: str, tables: Tables | None = None) -> str:
    return f"{warehouse.rstrip('/')}/{(tables or LAYER_TABLES)[name].layer}/{name}"


def _read_input(spark: SparkSession, name: str, source_dir: str, warehouse: str, tables: Tables) -> DataFrame:
    if name not in tables:
        return read_source(spark, source_dir, name)
    try:
        return read_table(spark, table_path(warehouse, name, tables))
    except ValueError as exc:
        raise ValueError(f"input table {name} is missing; build it first") from exc


def run_table(
    spark: SparkSession,
    name: str,
    *,
    source_dir: str,
    warehouse: str,
    rules: Mapping[str, Sequence[Rule]],
    as_of: _dt.datetime | None,
    tables: Tables = LAYER_TABLES,
) -> tuple[list[dict], DataFrame]:
    """Build, check, write, re-read and re-check one layer table.

    Returns the report rows of both checks and the stored table.  A failed
    pre-write check raises before anything is written; a failed post-write
    check raises after the write, which is not undone.
    """
    table = tables[name]
    inputs = [_read_input(spark, i, source_dir, warehouse, tables) for i in table.inputs]
    df = table.build(*inputs, as_of)
    table_rules = list(rules.get(name, []))
    keep = table.layer == "curated"
    if keep:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pre = count_violations(df, name, table_rules, PRE_WRITE)
        enforce(pre)
        path = table_path(warehouse, name, tables)
        dated = "ingestion_date" in df.columns
        day = only_day(df) if dated else None
        write_partitioned(df, path, as_of, many_days=dated and day is None, day=day)
    finally:
        if keep:
            df.unpersist()
    stored = read_partitioned(spark, path)
    post = count_violations(stored, name, table_rules, POST_WRITE)
    report = pre + post
    enforce(report)
    return report, stored


def _ancestors(names: Iterable[str]) -> list[str]:
    needed: set[str] = set()

    def visit(n: str) -> None:
        if n in needed or n not in LAYER_TABLES:
            return
        needed.add(n)
        for i in LAYER_TABLES[n].inputs:
            visit(i)

    for n in names:
        visit(n)
    order = REFRESH_ORDER + [n for n in LAYER_TABLES if n not in REFRESH_ORDER]
    return [n for n in order if n in needed]


def refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    names: Sequence[str] = tuple(REFRESH_ORDER),
    as_of: _dt.datetime | None = DEFAULT_AS_OF,
    rules: Mapping[str, Sequence[Rule]] | None = None,
    parallelism: int = 8,
    tables: Tables = LAYER_TABLES,
) -> list[dict]:
    """Build the tables ``names`` in dependency order and return every report row.

    A table is built only after its inputs passed their post-write check.
    Tables whose inputs are all ready run as concurrent Spark jobs (up to
    ``parallelism`` at once), so the four parsed tables, then the refined ones,
    then the curated ones share the cluster instead of queueing.  A table whose
    check fails keeps its previous output and its dependants are skipped; once
    every other table has run, the first failure (in table order) is raised
    with the whole report attached.  The report is in table order.
    """
    if rules is None:
        rules = load_rules(read_source(spark, source_dir, RULES_TABLE))
    pending = list(names)
    reports: dict[str, list[dict]] = {}
    errors: dict[str, QualityGateError] = {}
    done: set[str] = set()
    failed: set[str] = set()

    def build(name: str) -> tuple[str, list[dict], QualityGateError | None]:
        try:
            rows, _ = run_table(spark, name, source_dir=source_dir, warehouse=warehouse, rules=rules, as_of=as_of, tables=tables)
            return name, rows, None
        except QualityGateError as exc:
            return name, exc.report, exc
        except EmptyTableError as exc:
            return name, [], QualityGateError(str(exc), [])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        while pending:
            blocked = [n for n in pending if any(i in failed for i in tables[n].inputs)]
            failed.update(blocked)
            pending = [n for n in pending if n not in blocked]
            wave = [n for n in pending if all(i not in pending for i in tables[n].inputs)]
            if not wave:
                break
            for name, rows, error in pool.map(build, wave):
                reports[name] = rows
                if error is None:
                    done.add(name)
                else:
                    errors[name] = error
                    failed.add(name)
            pending = [n for n in pending if n not in wave]
    report = [row for name in names for row in reports.get(name, [])]
    first = next((errors[n] for n in names if n in errors), None)
    if first is not None:
        raise QualityGateError(str(first), report)
    return report


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    as_of: _dt.datetime | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild all thirteen layer tables from the four sources; return the combined rule report."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    return report_frame(spark, refresh(spark, source_dir, warehouse, REFRESH_ORDER, as_of))


def build_table(
    spark: SparkSession,
    name: str,
    source_dir: str,
    warehouse: str | None = None,
    as_of: _dt.datetime | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Build ``name`` and every table it depends on; return the stored table."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    refresh(spark, source_dir, warehouse, _ancestors([name]), as_of)
    return read_partitioned(spark, table_path(warehouse, name))


def validate_stored_table(
    spark: SparkSession,
    source_dir: str,
    table_name: str = "credit_portfolio",
    location: str | None = None,
) -> DataFrame:
    """Re-check a written layer table against its rules without rebuilding it.

    Rules come from the rules table in ``source_dir``.  Without a ``location``
    the table is first built into a fresh warehouse, so the check has a stored
    table to read.  Raises on an empty or missing table, and on a failed
    ``fail`` rule once every count is known.
    """
    rules = load_rules(read_source(spark, source_dir, RULES_TABLE))
    if location is None:
        warehouse = new_run_dir(spark, "warehouse")
        refresh(spark, source_dir, warehouse, _ancestors([table_name]), DEFAULT_AS_OF, rules)
        location = table_path(warehouse, table_name)
    try:
        stored = read_partitioned(spark, location)
    except ValueError as exc:
        raise ValueError(f"stored table {table_name} is missing at {location}") from exc
    report = count_violations(stored, table_name, rules.get(table_name, []), POST_WRITE)
    enforce(report)
    return report_frame(spark, report)


# One ready-made query per layer table: build it (and what it needs) from the
# sources in ``source_dir`` into a fresh warehouse and return the stored table.

def parsed_clients_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "parsed_clients", source_dir)


def parsed_collaterals_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "parsed_collaterals", source_dir)


def parsed_credits_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "parsed_credits", source_dir)


def parsed_market_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "parsed_market", source_dir)


def parsed_credit_feed_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "parsed_credit_feed", source_dir)


def refined_clients_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "refined_clients", source_dir)


def refined_collaterals_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "refined_collaterals", source_dir)


def refined_credits_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "refined_credits", source_dir)


def refined_market_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "refined_market", source_dir)


def client_summary_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "client_summary", source_dir)


def collaterals_summary_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "collaterals_summary", source_dir)


def credits_summary_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "credits_summary", source_dir)


def market_insights_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "market_insights", source_dir)


def credit_portfolio_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_table(spark, "credit_portfolio", source_dir)


STATEMENT_TABLES = [
    {
        "name": "parsed_statements",
        "layer": "parsed",
        "inputs": ["loan_statements"],
        "steps": [("round_columns", {"columns": ["amount_due", "amount_paid"], "decimals": 2}), ("stamp_ingestion", [])],
        "rules": [{"name": "days missing", "condition": "days_past_due IS NULL", "severity": "warn"}],
    },
    {
        "name": "refined_statements",
        "layer": "refined",
        "inputs": ["parsed_statements"],
        "steps": [("filter_not_null", [["amount_due", "days_past_due"]])],
        "rules": [
            {"name": "days missing", "condition": "days_past_due IS NULL", "severity": "fail"},
            {"name": "paid above due", "condition": "amount_paid > amount_due", "severity": "warn"},
        ],
    },
    {
        "name": "statement_summary",
        "layer": "curated",
        "inputs": ["refined_statements"],
        "transform": lambda statements: dealt_by("credit_id", statements)[0].groupBy("credit_id").agg(
            F.sum("amount_due").alias("total_due"), F.sum("amount_paid").alias("total_paid")
        ),
        "rules": [{"name": "nothing paid", "condition": "total_paid IS NULL OR total_paid = 0", "severity": "warn"}],
    },
]


def statement_tables_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule report of the loan statement tables, built from their declarations."""
    report = run_declared_tables(spark, STATEMENT_TABLES, source_dir, new_run_dir(spark, "warehouse"))
    return report_frame(spark, report)


def full_refresh_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh into a fresh warehouse; the combined rule report."""
    return full_refresh(spark, source_dir)


def validate_stored_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post-write report of a freshly stored credit portfolio, read back from storage."""
    return validate_stored_table(spark, source_dir, "credit_portfolio")
