import os

import pyarrow.parquet as pq
import pytest

from compare import duck_rows, duckdb_views, mismatches, spark_rows
from layerflow.operators.quality import Rule, load_rules
from layerflow.plans.audits import source_rule_report
from layerflow.sources.storage import read_table
from layerflow.sources.versions import VersionConflictError, commit_version, read_current, record_version
from layerflow.streaming import credits as credit_streams
from layerflow.streaming import market as market_streams


def land(source_file, landing, pieces, reverse=False):
    """Split a source table into ``pieces`` files, as loads would append them."""
    table = pq.read_table(source_file)
    size = -(-table.num_rows // pieces)
    slices = [table.slice(i * size, size) for i in range(pieces)]
    if reverse:
        slices.reverse()
    paths = []
    for i, part in enumerate(slices):
        path = os.path.join(landing, f"load-{i:03d}.parquet")
        paths.append((path, part))
    return paths


def write(paths):
    for path, part in paths:
        pq.write_table(part, path)


@pytest.fixture()
def folders(tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    return str(landing), str(tmp_path / "out"), str(tmp_path / "checkpoint")


def test_parsed_credits_resume_without_loss_or_repeat(spark, data_root, folders):
    source = f"{data_root}/sf0.001"
    landing, out, checkpoint = folders
    rules = load_rules(spark.read.parquet(f"{source}/quality_rules.parquet"))["parsed_credits"]
    files = land(f"{source}/credits.parquet", landing, 4)
    write(files[:2])
    credit_streams.parse_credits_stream(spark, landing, out, checkpoint, rules, max_files_per_trigger=1)
    first = read_table(spark, out).count()
    write(files[2:])
    credit_streams.parse_credits_stream(spark, landing, out, checkpoint, rules, max_files_per_trigger=1)
    credit_streams.parse_credits_stream(spark, landing, out, checkpoint, rules, max_files_per_trigger=1)
    stored = read_table(spark, out).select(*credit_streams.PARSED_CREDIT_COLUMNS)
    columns, expected = duck_rows(duckdb_views(source), credit_streams.STREAM_PARSED_CREDITS_SQL)
    assert 0 < first < len(expected)
    assert mismatches(spark_rows(stored), expected) == []
    counts = read_table(spark, f"{out}_rule_counts")
    assert counts.select("batch_id").distinct().count() == 4


def test_fail_rule_stops_the_stream_before_writing(spark, data_root, folders):
    landing, out, checkpoint = folders
    write(land(f"{data_root}/sf0.001/credits.parquet", landing, 1))
    with pytest.raises(Exception, match="always"):
        credit_streams.parse_credits_stream(spark, landing, out, checkpoint, [Rule(1, "always", "true", "fail")])
    assert not os.path.exists(os.path.join(out, "year=2026"))


def test_exposure_does_not_depend_on_arrival_order(spark, data_root, folders):
    source = f"{data_root}/odd"
    landing, out, checkpoint = folders
    write(land(f"{source}/credits.parquet", landing, 3, reverse=True))
    credit_streams.credit_exposure_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)
    got = credit_streams.exposure_from_log(spark, out)
    _, expected = duck_rows(duckdb_views(source), credit_streams.STREAM_CREDIT_EXPOSURE_SQL)
    assert mismatches(spark_rows(got), expected) == []


def test_rule_counts_equal_the_source_report(spark, data_root, folders):
    source = f"{data_root}/sf0.001"
    landing, out, checkpoint = folders
    write(land(f"{source}/credits.parquet", landing, 3))
    rules = load_rules(spark.read.parquet(f"{source}/quality_rules.parquet"))["parsed_credits"]
    credit_streams.rule_counts_stream(spark, landing, out, checkpoint, rules, max_files_per_trigger=1)
    got = credit_streams.rule_report(read_current(spark, out), rules)
    report = source_rule_report(spark, source).where("table_name = 'parsed_credits'")
    expected = report.select("position", "rule_name", "severity", "failed_rows", "total_rows")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_dedupe_and_hourly_windows_across_restarts(spark, data_root, folders, tmp_path):
    source = f"{data_root}/odd"
    landing, out, checkpoint = folders
    files = land(f"{source}/market_ticks.parquet", landing, 4)
    # A re-delivery of the first load arriving with the last one.
    files.append((files[-1][0].replace("load-003", "load-004"), files[0][1]))
    write(files[:3])
    market_streams.dedupe_quotes_stream(spark, landing, out, checkpoint, max_files_per_trigger=2)
    write(files[3:])
    market_streams.dedupe_quotes_stream(spark, landing, out, checkpoint, max_files_per_trigger=2)
    views = duckdb_views(source)
    _, expected = duck_rows(views, market_streams.STREAM_DEDUPE_QUOTES_SQL)
    stored = read_table(spark, out).select(*market_streams.QUOTE_COLUMNS)
    assert mismatches(spark_rows(stored), expected) == []
    windows, wcheck = str(tmp_path / "windows"), str(tmp_path / "wcheck")
    market_streams.hourly_quotes_stream(spark, landing, windows, wcheck, max_files_per_trigger=1)
    got = market_streams.hourly_quotes(spark, windows)
    _, expected = duck_rows(views, market_streams.STREAM_HOURLY_QUOTES_SQL)
    assert mismatches(spark_rows(got), expected) == []


def test_market_insights_state_survives_a_restart(spark, data_root, folders):
    source = f"{data_root}/odd"
    landing, out, checkpoint = folders
    files = land(f"{source}/market_ticks.parquet", landing, 4)
    write(files[:2])
    market_streams.market_insights_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)
    write(files[2:])
    market_streams.market_insights_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)
    _, expected = duck_rows(duckdb_views(source), market_streams.STREAM_MARKET_INSIGHTS_SQL)
    assert mismatches(spark_rows(read_current(spark, out)), expected) == []


def test_streams_go_on_after_compaction(spark, data_root, folders, tmp_path):
    source = f"{data_root}/odd"
    landing, out, checkpoint = folders
    files = land(f"{source}/market_ticks.parquet", landing, 3)
    # A re-delivery of the first load, arriving after the log was compacted.
    files.append((files[-1][0].replace("load-002", "load-003"), files[0][1]))
    write(files[:2])
    market_streams.hourly_quotes_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)
    before = spark_rows(market_streams.hourly_quotes(spark, out))
    market_streams.compact_hourly_quotes(spark, out)
    assert mismatches(spark_rows(market_streams.hourly_quotes(spark, out)), before) == []
    write(files[2:])
    market_streams.hourly_quotes_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)
    _, expected = duck_rows(duckdb_views(source), market_streams.STREAM_HOURLY_QUOTES_SQL)
    assert mismatches(spark_rows(market_streams.hourly_quotes(spark, out)), expected) == []


@pytest.mark.parametrize("earlier_batches", [0, 1])
def test_compaction_keeps_a_stopped_batch_apart(spark, data_root, folders, monkeypatch, earlier_batches):
    source = f"{data_root}/sf0.001"
    landing, out, checkpoint = folders
    files = land(f"{source}/market_ticks.parquet", landing, 2)
    if earlier_batches:
        write(files[:1])
        market_streams.hourly_quotes_stream(spark, landing, out, checkpoint)
    write(files)
    real = market_streams.write_batch

    def stops_before_windows(df, batch_id, path, partition_by=()):
        if path.endswith("/windows"):
            raise RuntimeError("stopped")
        real(df, batch_id, path, partition_by)

    monkeypatch.setattr(market_streams, "write_batch", stops_before_windows)
    with pytest.raises(Exception, match="stopped"):
        market_streams.hourly_quotes_stream(spark, landing, out, checkpoint)
    monkeypatch.undo()
    market_streams.compact_hourly_quotes(spark, out)
    market_streams.hourly_quotes_stream(spark, landing, out, checkpoint)
    _, expected = duck_rows(duckdb_views(source), market_streams.STREAM_HOURLY_QUOTES_SQL)
    assert mismatches(spark_rows(market_streams.hourly_quotes(spark, out)), expected) == []


def test_outages_with_late_quotes_restarts_and_compaction(spark, data_root, folders):
    source = f"{data_root}/odd"
    landing, out, checkpoint = folders
    files = land(f"{source}/market_ticks.parquet", landing, 4, reverse=True)
    write(files[:2])
    market_streams.quote_stretches_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)
    market_streams.compact_quote_stretches(spark, out)
    write(files[2:])
    market_streams.quote_stretches_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)
    _, expected = duck_rows(duckdb_views(source), market_streams.STREAM_QUOTE_OUTAGES_SQL)
    assert mismatches(spark_rows(market_streams.quote_outages(spark, out)), expected) == []


def test_a_silence_lasts_a_full_day(spark, folders):
    landing, out, checkpoint = folders
    times = ["2026-10-01 00:00:00Z", "2026-10-01 23:59:59.999999Z", "2026-10-02 23:59:59.999999Z", "2026-10-03 23:59:59.999998Z"]
    rows = ", ".join(f"({i}L, ' a', CAST(NULL AS DOUBLE), 0.0D, TIMESTAMP '{t}')" for i, t in enumerate(times))
    spark.sql(f"SELECT * FROM VALUES {rows} AS t(market_id, symbol, price, change_pct, ingestion_date)").write.mode("append").parquet(landing)
    market_streams.quote_stretches_stream(spark, landing, out, checkpoint)
    assert sorted((r.symbol, r.quotes, r.silent_until is None) for r in market_streams.quote_outages(spark, out).collect()) == [("A", 2, False), ("A", 2, True)]


def test_compaction_forgets_old_quotes_and_keeps_their_windows(spark, folders):
    landing, out, checkpoint = folders
    rows = "VALUES (1L, 'A', 2.0D, 0.0D, TIMESTAMP '2026-08-01 10:05:00Z'), (2L, 'A', 4.0D, 0.0D, TIMESTAMP '2026-10-01 10:05:00Z')"
    quotes = spark.sql(f"SELECT * FROM {rows} AS t(market_id, symbol, price, change_pct, ingestion_date)")
    schema = market_streams.SOURCE_SCHEMAS["market_ticks"]
    quotes.select(*[quotes[f.name].cast(f.dataType) for f in schema]).write.mode("append").parquet(landing)
    market_streams.hourly_quotes_stream(spark, landing, out, checkpoint)
    market_streams.compact_hourly_quotes(spark, out, lateness_days=31)
    seen = read_table(spark, f"{market_streams.log_folder(spark, out)}/seen")
    assert [r.market_id for r in seen.collect()] == [2]
    assert sorted((r.quotes, r.avg_price) for r in market_streams.hourly_quotes(spark, out).collect()) == [(1, 2.0), (1, 4.0)]


def test_loan_log_compacts_to_one_row_per_loan(spark, data_root, folders):
    source = f"{data_root}/odd"
    landing, out, checkpoint = folders
    files = land(f"{source}/credits.parquet", landing, 3)
    write(files[:2])
    credit_streams.credit_exposure_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)
    credit_streams.compact_loans(spark, out)
    loans = read_table(spark, f"{credit_streams.log_folder(spark, out)}/loans")
    assert loans.count() == loans.select("credit_id").distinct().count()
    write(files[2:])
    credit_streams.credit_exposure_stream(spark, landing, out, checkpoint, max_files_per_trigger=1)
    _, expected = duck_rows(duckdb_views(source), credit_streams.STREAM_CREDIT_EXPOSURE_SQL)
    assert mismatches(spark_rows(credit_streams.exposure_from_log(spark, out)), expected) == []


def test_overtaken_writer_is_told(spark, scratch):
    commit_version(spark, scratch, spark.range(1), 0)
    commit_version(spark, scratch, spark.range(2), 1)
    with pytest.raises(VersionConflictError):
        record_version(spark, scratch, 1, f"{scratch}/late")
    assert read_current(spark, scratch).count() == 2


def test_rules_with_subqueries_cannot_run_on_a_stream(spark, folders):
    landing, out, checkpoint = folders
    rule = Rule(1, "known client", "client_id NOT IN (SELECT client_id FROM borrowers)", "warn")
    with pytest.raises(ValueError, match="known client"):
        credit_streams.rule_counts_stream(spark, landing, out, checkpoint, [rule])
