import pytest
from pyspark.sql import functions as F

from layerflow.operators.quality import (
    EmptyTableError,
    QualityGateError,
    Rule,
    count_violations,
    load_rules,
    run_validations,
)


@pytest.fixture()
def clients(spark):
    # Made-up client rows for the test.
    return spark.createDataFrame([(1, "Alice", 0), (None, "Bob", 2), (3, None, None)], "client_id bigint, name string, g int")


def test_fail_rule_raises_after_counting_all(clients):
    rules = [
        Rule(1, "null key", "client_id IS NULL", "FAIL"),
        Rule(2, "gender", "g NOT IN (0, 1)", "warn"),
    ]
    with pytest.raises(QualityGateError, match="null key") as err:
        run_validations(clients, "parsed_clients", rules)
    counts = {r["rule_name"]: r["failed_rows"] for r in err.value.report}
    assert counts == {"null key": 1, "gender": 1}


def test_warn_and_unknown_severity_only_report(clients):
    rules = [Rule(1, "null key", "client_id IS NULL", "warn"), Rule(2, "name", "name IS NULL", "warning")]
    report = run_validations(clients, "t", rules)
    assert [r["status"] for r in report] == ["warn", "warn"]
    assert all(r["total_rows"] == 3 for r in report)


def test_null_condition_is_no_violation(spark):
    df = spark.createDataFrame([(0,), (2,), (None,)], "x int")
    report = count_violations(df, "t", [Rule(1, "x", "x NOT IN (0, 1)", "fail")])
    assert report[0]["failed_rows"] == 1


def test_counts_equal_per_rule_filters(spark, data_root):
    credits = spark.read.parquet(f"{data_root}/sf0.001/credits.parquet")
    rules = [
        Rule(1, "status", "status NOT IN (0, 1)", "warn"),
        Rule(2, "over", "balance > amount", "warn"),
        Rule(3, "repeat", "credit_id IN (SELECT credit_id FROM credits_t GROUP BY credit_id HAVING count(*) > 1)", "warn"),
    ]
    report = count_violations(credits, "credits_t", rules)
    credits.createOrReplaceTempView("credits_t")
    for rule, row in zip(rules, report):
        assert row["failed_rows"] == spark.sql(f"SELECT count(*) FROM credits_t WHERE {rule.condition}").first()[0]
    spark.catalog.dropTempView("credits_t")


def test_empty_or_missing_table_raises(spark):
    empty = spark.createDataFrame([], "x int")
    with pytest.raises(EmptyTableError):
        count_violations(empty, "t", [])
    with pytest.raises(EmptyTableError):
        count_violations(None, "t", [])


def test_load_rules_orders_by_position(spark):
    rules = spark.createDataFrame(
        [("a", 2, "second", "x > 1", "warn"), ("a", 1, "first", "x < 0", "fail"), ("b", 1, "other", "true", "warn")],
        "table_name string, position int, rule_name string, condition string, severity string",
    )
    loaded = load_rules(rules)
    assert [r.name for r in loaded["a"]] == ["first", "second"]


def test_more_rules_need_no_more_jobs(spark, scratch):
    path = f"{scratch}/t"
    spark.range(100).withColumn("y", F.col("id") % 3).write.parquet(path)
    jobs = []
    for count in (1, 8):
        spark.sparkContext.setJobGroup(f"rules-{count}", "counting")
        report = count_violations(spark.read.parquet(path), "t", [Rule(i, f"r{i}", f"id >= {i}", "warn") for i in range(count)])
        assert [r["failed_rows"] for r in report] == [100 - i for i in range(count)]
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"rules-{count}")))
    assert 0 < jobs[0] == jobs[1]


def test_concurrent_checks_of_one_name_do_not_mix(spark):
    from concurrent.futures import ThreadPoolExecutor

    small = spark.range(10).withColumnRenamed("id", "x")
    large = spark.range(1000).withColumnRenamed("id", "x")
    rule = [Rule(1, "self", "x IN (SELECT x FROM shared WHERE x >= 5)", "warn")]
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda df: count_violations(df, "shared", rule), [small, large] * 4))
    assert [r[0]["total_rows"] for r in results] == [10, 1000] * 4
    assert [r[0]["failed_rows"] for r in results] == [5, 995] * 4
