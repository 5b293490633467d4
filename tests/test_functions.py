"""Scalar functions: order times, key hashes, wire-format decoding and encoding, verdicts."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from shiprisk.functions import  key_hash, order_month, parse_order_time


def test_order_time_shapes(spark):
    cases = {
        "3/7/2017 4:05": dt.datetime(2017, 3, 7, 4, 5),
        "03/07/2017 04:05": dt.datetime(2017, 3, 7, 4, 5),
        "12/31/2017 23:59": dt.datetime(2017, 12, 31, 23, 59),
        "junk": None, "2/30/2017 1:00": None, "3/7/2017 4:05:09": None, "3/7/17 4:05": None,
        "2017-03-07 04:05": None, "": None, " 3/7/2017 4:05": None, "3/7/2017 4:5": None, "3/7/2017 24:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    rows = df.select("s", parse_order_time("s").alias("t"), order_month("s").alias("m")).collect()
    for r in rows:
        expected = cases.get(r.s)
        got = r.t.replace(tzinfo=None) if r.t is not None else None
        assert got == expected, r.s
        assert r.m == (expected.month if expected else None)


def test_order_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.createDataFrame([("1/1/2017 0:30",)], "s string").select(
            order_month("s").alias("m"), F.unix_timestamp(parse_order_time("s")).alias("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.m == 1
    assert row.u == int(dt.datetime(2017, 1, 1, 0, 30, tzinfo=dt.timezone.utc).timestamp())


def test_key_hash_matches_md5_definition(spark):
    ids = [1, 42, 68719476736, 9_000_000_000_000]
    df = spark.createDataFrame([(i,) for i in ids], "k bigint")
    got = {r.k: r.h for r in df.select("k", key_hash("split", "k").alias("h")).collect()}
    for i in ids:
        assert got[i] == int(hashlib.md5(f"split|42|{i}".encode()).hexdigest()[:8], 16)


# Made-up feed lines for the test, deliberately malformed in the ways a feed can be.
LINES = [
    '{"Type": "CASH", "Days for shipment (scheduled)": 2, "Category Id": 7, "Customer Segment": "Consumer", '
    '"Order Item Quantity": 3, "Order Region": "US Center ", "order_month": 5}',
    '{"Type": "CASH", "Days for shipment (scheduled)": "2"}',
    '{"Type": "CASH", "Category Id": 2.5}',
    '{"Type": "CASH", "Category Id": 3000000000}',
    '{"type": "CASH", "Category Id": 4}',
    '{"Type": 12, "Order Region": "C\\u00e9ntral Asia\\t"}',
    '{"Type": null, "Category Id": 1, "note": "extra member"}',
    'not json at all',
    '{"Type": "CASH", "Days for shipm',
    '',
    '{"Type": "CASH", "Category Id": 4} and more',
    '{"Type": "CASH", "Category Id": 4} \t',
]


def test_ingest_keeps_every_line(spark, scratch):
    from pyspark.sql import types as T

    from shiprisk.sources.csv import ingest_export

    # A made-up export with one bad value in each column, a short and a long line.
    lines = ["a,b", "1,2", "x,2", "1,y", "1", "1,2,3", "5,6"]
    with open(f"{scratch}/in.csv", "w") as out:
        out.write("\n".join(lines) + "\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    good = ingest_export(spark, f"{scratch}/in.csv", f"{scratch}/good", f"{scratch}/bad", schema, ["a", "b"])
    assert sorted(map(tuple, good.collect())) == [(1, 2), (5, 6)]
    assert sorted(r.line for r in spark.read.parquet(f"{scratch}/bad").collect()) == sorted(lines[2:6])


def test_order_time_keeps_its_hour_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("3/12/2017 2:30",), ("11/5/2017 1:30",), ("2/30/2017 1:00",)], "t string")
        seconds = [r[0] for r in rows.select(F.unix_seconds(parse_order_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seconds == [1489285800, 1509845400, None]


def test_csv_text_with_line_breaks_comes_back_unchanged(spark, scratch):
    from shiprisk.sources.csv import csv_scan, read_csv_as, write_csv
    rows = [(1, "two\nlines"), (2, " spaced "), (3, ""), (4, None), (5, 'a "quote"\r\nand, comma')]
    table = spark.createDataFrame(rows, "id int, note string")
    write_csv(table, f"{scratch}/notes")
    assert sorted(map(tuple, read_csv_as(spark, f"{scratch}/notes", table.schema).collect())) == rows
    assert sorted(map(tuple, csv_scan(spark, f"{scratch}/notes").collect())) == rows
