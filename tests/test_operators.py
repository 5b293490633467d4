"""Filters, profiles, validation and CSV round trips on small rows built by the tests."""

from pyspark.sql import functions as F

from shiprisk.operators import filters, profile
from shiprisk.sources.csv import read_csv_as, write_csv


def test_exclude_canceled_is_exact(spark):
    df = spark.createDataFrame([("CANCELED",), ("canceled",), ("CANCELED ",), ("COMPLETE",), (None,)], "order_status string")
    kept = sorted(r.order_status for r in filters.exclude_canceled(df).collect())
    assert kept == ["CANCELED ", "COMPLETE", "canceled"]


def test_recode_and_constant_violations(spark):
    df = spark.createDataFrame([("Same Day", 0), ("same day", 1), (None, None), ("First Class", 0)],
                               "shipping_mode string, product_status int")
    modes = [r.shipping_mode for r in filters.fold_same_day(df).collect()]
    assert modes == ["First Class", "same day", None, "First Class"]
    assert filters.constant_violations(df, "product_status", 0).count() == 1


def test_prune_rejects_missing_columns(spark):
    df = spark.createDataFrame([(1,)], "type int")
    try:
        filters.prune_columns(df, "training")
    except ValueError:
        return
    raise AssertionError("a missing column must raise")


def test_monthly_counts_reports_null_group_as_zero(spark):
    df = spark.createDataFrame([("1/5/2016 1:00",), ("1/9/2017 2:00",), ("bad",)], "order_date string")
    got = {r.order_month: r.n for r in profile.monthly_counts(df).collect()}
    assert got == {1: 2, None: 0}


def test_null_profile_and_distinct_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("", float("nan")), (None, None), ("a ", 2.0)], "t string, x double")
    row = profile.null_profile(df).first()
    assert (row.t, row.x) == (1, 1)
    values = {(r.column_name, r.value) for r in profile.distinct_values(df, ["t"]).collect()}
    assert values == {("t", "a"), ("t", ""), ("t", None), ("t", "a ")}


def test_column_roles_from_schema(spark):
    df = spark.createDataFrame([], "a bigint, b string, label int, c double")
    rows = [tuple(r) for r in profile.column_roles(spark, df, "label").collect()]
    assert rows == [(0, "a", "bigint", "numeric"), (1, "b", "string", "categorical"), (3, "c", "double", "numeric")]


def test_csv_round_trip_keeps_spaces_and_nulls(spark, scratch):
    df = spark.createDataFrame([(" a", "South of  USA ", 1), ("", None, None), ("x", "y", 2)], "s string, r string, n int")
    path = f"{scratch}/csv"
    write_csv(df, path)
    write_csv(df.limit(1), path)  # replaces earlier output
    write_csv(df, path)
    back = read_csv_as(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert back.where(F.col("s") == "").count() == 1 and back.where(F.col("r").isNull()).count() == 1


def test_profile_columns_counts_nulls_per_column(spark):
    df = spark.createDataFrame([(1, None, 0), (None, "x", 1), (None, "", 1)], "a bigint, b string, label int")
    rows = [tuple(r) for r in profile.profile_columns(spark, df, "label").collect()]
    assert rows == [(0, "a", "bigint", "numeric", 2), (1, "b", "string", "categorical", 1),
                    (2, "label", "int", "label", 0)]
