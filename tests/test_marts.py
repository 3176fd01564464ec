"""The curated marts on a small hand-computed fixture."""

import pytest

from layerflow.plans import marts


@pytest.fixture()
def refined(spark):
    # Made-up clients, loans and collateral for the test.
    clients = spark.createDataFrame(
        [(1, "Ann", 40000, 2), (2, "Bo", 10000, 1), (3, "Cy", 0, 3), (4, "Di", 2, 3)],
        "client_id int, name string, income int, loan_count int",
    )
    credits = spark.createDataFrame(
        [(1, 6000.0, 1000.0, 0), (1, 4000.0, 3000.0, 1), (2, 5000.0, 2000.0, 0), (3, 12000.0, 0.0, 1),
         (4, 100.0, 50.0, 0), (8, 1000.0, 800.0, 0), (9, 20000.0, 15000.0, 1)],
        "client_id int, amount double, balance double, status int",
    )
    collaterals = spark.createDataFrame(
        [(1, "lombard_loans", 3000.0), (1, "company_equipment", 5000.0), (2, "lombard_loans", 1000.0),
         (2, "lombard_loans", 1000.0), (3, "lombard_loans", 500.0), (8, "lombard_loans", 400.0)],
        "client_id int, type string, value double",
    )
    market = spark.createDataFrame(
        [("X", 10.0, 1.0), ("X", 14.0, -3.0), ("Y", 5.0, None)], "symbol string, price double, change_pct double"
    )
    return clients, credits, collaterals, market


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_credit_portfolio(refined):
    clients, credits, collaterals, _ = refined
    got = rows(marts.credit_portfolio(credits, clients, collaterals))
    assert got == [
        (1, "Ann", 10000.0, 4000.0, 5000.0, 6000.0, 8000.0, 2, 0.25, 2.0, 0),
        (2, "Bo", 5000.0, 2000.0, 5000.0, 5000.0, 2000.0, 1, 0.5, 1.0, 0),
        (3, "Cy", 12000.0, 0.0, 12000.0, 12000.0, 500.0, 1, None, None, 0),
        (4, "Di", 100.0, 50.0, 100.0, 100.0, None, None, 50.0, None, 1),
        (8, None, 1000.0, 800.0, 1000.0, 1000.0, 400.0, 1, None, 0.5, 1),
        (9, None, 20000.0, 15000.0, 20000.0, 20000.0, None, None, None, None, 0),
    ]


def test_portfolio_requires_side_inputs(refined):
    clients, credits, collaterals, _ = refined
    with pytest.raises(ValueError, match="client"):
        marts.credit_portfolio(credits, None, collaterals)
    with pytest.raises(ValueError, match="collaterals"):
        marts.credit_portfolio(credits, clients, None)


def test_other_marts(refined):
    clients, credits, collaterals, market = refined
    assert rows(marts.client_summary(clients)) == [
        (1, "Ann", 2, 2.0, 0.00005, 0), (2, "Bo", 1, 1.0, 0.0001, 0), (3, "Cy", 3, 3.0, None, 0), (4, "Di", 3, 3.0, 1.5, 1),
    ]
    assert rows(marts.collaterals_summary(collaterals)) == [
        (1, 8000.0, 2, 0.00025), (2, 2000.0, 1, 0.0005), (3, 500.0, 1, 0.002), (8, 400.0, 1, 0.0025),
    ]
    assert rows(marts.credits_summary(credits)) == [
        (1, 10000.0, 5000.0, 0), (2, 5000.0, 5000.0, 0), (3, 12000.0, 12000.0, 1), (4, 100.0, 100.0, 0),
        (8, 1000.0, 1000.0, 0), (9, 20000.0, 20000.0, 1),
    ]
    assert rows(marts.market_insights(market)) == [("X", 12.0, 14.0, 10.0, -1.0, 4.0), ("Y", 5.0, 5.0, 5.0, None, 0.0)]


def test_repeated_client_rows_multiply(spark, refined):
    clients, credits, collaterals, _ = refined
    doubled = clients.unionByName(clients.where("client_id = 1"))
    out = marts.credit_portfolio(credits, doubled, collaterals)
    assert out.where("client_id = 1").count() == 2


def test_plan_has_no_python_udf_or_cartesian(refined):
    clients, credits, collaterals, _ = refined
    plan = marts.credit_portfolio(credits, clients, collaterals)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
