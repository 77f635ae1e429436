import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bosun.functions.cleaning import clean_number, parse_date_text, parse_timestamp_text
from bosun.functions.fields import key_problem, resolve, truthiness, value_text, value_type
from bosun.sources.feeds import parse_landings


def _one(spark, payload, expr, key=None):
    df = spark.createDataFrame([(payload,)], "payload string").select(F.parse_json("payload").alias("v"))
    if key is not None:
        df = df.select(F.try_variant_get("v", f"$.{key}", "variant").alias("x"))
        df = df.select("x", value_type("x").alias("t"))
    return df.select(expr().alias("out")).first()["out"]


def test_first_present_alias_is_case_sensitive(spark):
    r = lambda: resolve("v", ["vesselId", "VesselId", "id", "Id"])
    got = _one(spark, '{"vesselId": null, "Id": "B", "id": "A"}', lambda: r()["alias"])
    assert got == "id"
    assert _one(spark, '{"VesselId": "", "id": "A"}', lambda: r()["alias"]) == "VesselId"
    assert _one(spark, '{"other": 1}', r) is None


def test_value_text_of_numbers(spark):
    def text(doc):
        return _one(spark, doc, lambda: value_text("x", "t"), key="x")
    assert text('{"x": 1.0}') == "1"
    assert text('{"x": 1.5e12}') == "1500000000000"
    assert text('{"x": 2.675}') == "2.675"
    assert text('{"x": 12450.50}') == "12450.5"
    assert text('{"x": true}') == "true"
    assert text('{"x": "0"}') == "0"


def test_key_problems(spark):
    def problem(doc):
        return _one(spark, doc, lambda: key_problem("x", "t"), key="id")
    assert problem('{"id": ""}') == "empty"
    assert problem('{"id": 0}') == "zero"
    assert problem('{"id": 0.0}') == "zero"
    assert problem('{"id": false}') == "zero"
    assert problem('{"id": "0"}') is None
    assert problem('{"id": " "}') is None
    assert problem('{"x": 1}') == "missing"


def test_truthiness(spark):
    def truth(doc):
        return _one(spark, doc, lambda: truthiness("x", "t"), key="c")
    assert truth('{"c": "false"}') is True
    assert truth('{"c": "0"}') is True
    assert truth('{"c": ""}') is False
    assert truth('{"c": 0}') is False
    assert truth('{"c": 2}') is True
    assert truth('{"c": null}') is False
    assert truth('{}') is False


def test_payload_shapes(spark):
    rows = ['{"a":1}', "null", "[1,2]", '"s"', "12", "true", '{"a":1', "", ' {"a":1} ', '{"a":1} x',
            '{"a":1}{"b":2}', "1],[2"]
    df = spark.createDataFrame([(r,) for r in rows], "payload string")
    kinds = [r["_kind"] for r in parse_landings(df).collect()]
    assert kinds == ["object", "null", "array", "string", "number", "boolean", "invalid", "invalid",
                     "object", "invalid", "invalid", "invalid"]


def test_dates(spark):
    vals = ["2026-05-01", "2026-05-01T00:00:00Z", "2026-02-30", "2026-5-1", "31/03/2026", "", "abc"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    assert got == [dt.date(2026, 5, 1), dt.date(2026, 5, 1), None, None, None, None, None]


def test_timestamps(spark):
    vals = ["2026-05-01", "2026-05-01 08:00", "2026-05-01T08:00:30.5Z", "2026-05-01T08:00:30+02:00",
            "2026-05-01T24:00", "2026-05-01T08:00:30.1234567", " 2026-05-01", "2026-02-30T01:00"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parse_timestamp_text("t")).collect()]
    assert got == [dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 1, 8), dt.datetime(2026, 5, 1, 8, 0, 30, 500000),
                   dt.datetime(2026, 5, 1, 6, 0, 30), None, None, None, None]


def test_numbers(spark):
    docs = ['{"x": "3.9"}', '{"x": " -1 "}', '{"x": "1e10"}', '{"x": ".5"}', '{"x": "nan"}', '{"x": "inf"}',
            '{"x": "12 450,5"}', '{"x": "9.5h"}', '{"x": true}', '{"x": 1e400}', '{"x": [1]}', '{"x": 2.675}']
    df = spark.createDataFrame([(d,) for d in docs], "p string").select(
        F.try_variant_get(F.parse_json("p"), "$.x", "variant").alias("v"))
    df = df.select("v", value_type("v").alias("t"))
    d, x = clean_number("v", "t")
    got = df.select(d.alias("d"), x.alias("x")).collect()
    assert [r["d"] for r in got] == [3.9, -1.0, 1e10, 0.5, None, None, None, None, 1.0, None, None, 2.675]
    assert got[-1]["x"] == Decimal("2.675")
