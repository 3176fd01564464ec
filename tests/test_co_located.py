"""Reports by client on bucketed tables move no rows."""

from layerflow.plans.co_located import co_located_portfolio


def test_portfolio_needs_no_exchange(spark, data_root):
    portfolio = co_located_portfolio(spark, f"{data_root}/sf0.001")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send around
    try:
        plan = portfolio.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
