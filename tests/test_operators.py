import hashlib

import pytest
from pyspark.sql import functions as F

from layerflow.operators import columns, filters


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_int_text_edge_cases(spark):
    cases = {
        "10": 10, "10.1": 10, " 10 ": 10, "10.": 10, "-10.9": -10, "+7": 7, ".5": 0, "-.5": 0, ".": 0,
        "1e3": None, "abc": None, "": None, "-": None, "10.1x": None, "3000000000": None, "1.9": 1,
        "0.0": 0, " 1": 1, "open": None, None: None,
    }
    df = columns.parse_int(one_column(spark, list(cases), "s string"), "s")
    assert df.schema["s"].dataType.simpleString() == "int"
    got = [r.s for r in df.collect()]
    assert got == list(cases.values())


def test_parse_int_numbers_truncate_and_null_out_of_range(spark):
    df = columns.parse_int(one_column(spark, [1234.99, -10.9, float("nan"), float("inf"), 1e10, None], "x double"), "x")
    assert [r.x for r in df.collect()] == [1234, -10, None, None, None, None]
    big = columns.parse_int(one_column(spark, [5, 3000000000], "x bigint"), ["x"])
    assert [r.x for r in big.collect()] == [5, None]


def test_parse_float(spark):
    df = columns.parse_float(one_column(spark, [" 1e3 ", "NaN", "1,5", "", "10", "20", "10.1"], "s string"), "s")
    got = [r.s for r in df.collect()]
    assert got[0] == 1000.0 and got[1] != got[1] and got[2:4] == [None, None] and got[4:] == [10.0, 20.0, 10.1]
    assert df.schema["s"].dataType.simpleString() == "double"


def test_round_ties_away_from_zero(spark):
    df = columns.round_columns(one_column(spark, [1.005, 2.675, -0.125, None, float("nan")], "x double"), "x", 2)
    got = [r.x for r in df.collect()]
    assert got[:4] == [1.01, 2.68, -0.13, None] and got[4] != got[4]


def test_mask_hash_keeps_clear_columns(spark):
    # Made-up names and cities for the test.
    df = spark.createDataFrame([("Ada", "1 Main St, Lisbon"), ("Bo Li", None)], "name string, address string")
    out = columns.mask_columns(df, ["name", "address"]).collect()
    assert out[0].name == "Ada"
    assert out[0].name_masked == hashlib.sha256("Ada".encode()).hexdigest()
    assert out[0].name_masked == "99a563ab2f6e21e96998f9fddd2a2bab82b70ac019579502b8d7fc0032ff62bb"
    assert out[1].address_masked is None
    with pytest.raises(ValueError):
        columns.mask_columns(df, ["name"], method="scramble")


def test_mask_partial(spark):
    df = one_column(spark, ["Ada Li", "A", "", None, "Vaë Lu", " pad"], "name string")
    got = [r.name_masked for r in columns.mask_partial(df, "name").collect()]
    assert got == ["A*****", "A", "", None, "V*****", " ***"]


def test_stamp_replaces_load_time(spark):
    import datetime as dt

    as_of = dt.datetime(2026, 10, 31, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, dt.datetime(2020, 1, 1))], "col bigint, ingestion_date timestamp")
    out = columns.stamp_ingestion(df, as_of).select(F.unix_micros("ingestion_date").alias("m")).first()
    assert out.m == int(as_of.timestamp()) * 1_000_000


def test_rename_follows_chains_and_lists_missing(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "id int, amount double, balance double")
    renamed = columns.rename_columns(df, {"amount": "principal", "principal": "loan_amount", "balance": "outstanding"})
    assert renamed.columns == ["id", "loan_amount", "outstanding"]
    with pytest.raises(ValueError, match="nope.*gone"):
        columns.rename_columns(df, {"nope": "x", "amount": "a", "gone": "y"})
    # One at a time, a swap is impossible: both columns end up named amount.
    swapped = columns.rename_columns(df, {"amount": "balance", "balance": "amount"})
    assert swapped.columns == ["id", "amount", "amount"]


def test_map_values(spark):
    df = one_column(spark, ["Lombard Loans", "lombard loans", None, "Artwork"], "type string")
    out = columns.map_values(df, "type", {"Lombard Loans": "lombard_loans"}, default="Unknown")
    assert [r.type for r in out.collect()] == ["lombard_loans", "Unknown", "Unknown", "Unknown"]
    nums = columns.map_values(one_column(spark, [0, 1, 2], "x int"), "x", {0: "no", 1: "yes"})
    assert [r.x for r in nums.collect()] == ["no", "yes", None]
    assert [r.x for r in columns.map_values(df.toDF("x"), "x", {}).collect()] == [None] * 4


def test_retain_drop_cast(spark):
    df = spark.createDataFrame([(1, "2", 3.456)], "a int, b string, c double")
    assert columns.retain_columns(df, ["c", "a"]).columns == ["c", "a"]
    with pytest.raises(ValueError, match="x, y"):
        columns.retain_columns(df, ["a", "x", "y"])
    assert columns.retain_columns(df, [], strict=False).columns == ["a", "b", "c"]
    assert columns.drop_columns(df, ["b", "zzz"]).columns == ["a", "c"]
    cast = columns.cast_columns(df, {"b": "bigint", "c": "decimal(18,2)", "a": "string"}).first()
    assert (cast.a, cast.b, str(cast.c)) == ("1", 2, "3.46")
    with pytest.raises(ValueError):
        columns.cast_columns(df, {"missing": "int"})


def test_cast_timestamp_to_utc_date(spark):
    import datetime as dt

    df = spark.sql("SELECT timestamp_micros(1793487600000000) AS t")  # 2026-10-31T01:00:00Z
    out = columns.cast_columns(df, {"t": "date"}).first()
    assert out.t == dt.date(2026, 10, 31)


def test_filters(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(1, "a", 1.0, 2.0), (2, "", nan, 1.0), (3, " ", None, 0.0), (None, None, -1.0, -1.0)],
        "k int, s string, x double, y double",
    )
    assert [r.k for r in filters.filter_not_null(df, "x").collect()] == [1, 2, None]
    assert [r.k for r in filters.filter_not_empty(df, ["s"]).collect()] == [1, 3]
    assert [r.k for r in filters.filter_positive(df, ["x"]).collect()] == [1, 2]
    assert [r.k for r in filters.filter_within_reference(df, ["y"], "x").collect()] == [2, None]
    assert [r.k for r in filters.filter_allowed_values(df, {"k": [1, 3], "s": None}).collect()] == [1, 3]
    assert [r.k for r in filters.filter_allowed_values(df, s=["a", "b"]).collect()] == [1]
    with pytest.raises(ValueError):
        filters.filter_not_null(df, "nope")
    once = filters.filter_positive(df, ["x", "y"])
    twice = filters.filter_positive(once, ["x", "y"])
    assert sorted(repr(tuple(r)) for r in once.collect()) == sorted(repr(tuple(r)) for r in twice.collect())


def test_text_number_allow_list_never_raises(spark):
    df = one_column(spark, ["0", "1", "a", None], "g string")
    assert [r.g for r in filters.filter_allowed_values(df, g=[0, 1]).collect()] == ["0", "1"]


def test_same_results_with_ansi_off(spark):
    texts = ["10.1", "abc", "3000000000", "+7", ".", None]
    df = one_column(spark, texts, "s string")
    before = [r.s for r in columns.parse_int(df, "s").collect()]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = [r.s for r in columns.parse_int(df, "s").collect()]
        nums = one_column(spark, [float("nan"), 1e10, -10.9], "x double")
        assert [r.x for r in columns.parse_int(nums, "x").collect()] == [None, None, -10]
        casts = columns.cast_columns(df, {"s": "double"}).collect()
        assert [r.s for r in casts][:3] == [10.1, None, 3e9]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert before == after == [10, None, None, 7, 0, None]
