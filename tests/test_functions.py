"""Column rules on hand-made values with known answers."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from gridledger.functions import is_blank, one_decimal, parse_day, parse_iso_day, parse_measure, strip


def exact_one_decimal(x):
    if x is None:
        return None
    if x != x:
        return "NaN"
    d = Decimal(x).copy_abs().quantize(Decimal("0.1"), ROUND_HALF_UP)
    return ("-" if x < 0 else "") + format(d, "f")


def test_one_decimal_rounds_the_exact_binary_value(spark):
    rng = random.Random(7)
    values = [0.15, 0.25, 0.05, -0.04, -0.05, 24.95, 68.75, 51.65, 0.0, -0.0, 848.8, None, float("nan")]
    values += [round(rng.uniform(-5000, 5000), rng.choice([1, 2, 3])) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", one_decimal("x").alias("t")).collect():
        assert row.t == exact_one_decimal(row.x), row


def test_one_decimal_examples(spark):
    df = spark.createDataFrame([(0.15,), (0.25,), (-0.04,), (float("inf"),)], "x double")
    assert [r[0] for r in df.select(one_decimal("x")).collect()] == ["0.1", "0.3", "-0.0", "Infinity"]


def test_day_parsing(spark):
    cases = {
        "2026-03-07": "2026-03-07",
        "2026-3-7": "2026-03-07",
        " 2026-01-01\t": "2026-01-01",
        "　2026-01-05 ": "2026-01-05",
        "2026-02-30": None,
        "20261201": None,
        "2026-01-01T00": None,
        "+2026-01-01": None,
        "x": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (r.d.isoformat() if r.d else None) for r in df.select("s", parse_day("s").alias("d")).collect()}
    assert got == cases
    iso = spark.createDataFrame([("2026-3-7",), ("2026-03-07",)], "s string").select(parse_iso_day("s")).collect()
    assert [r[0] is None for r in iso] == [True, False]


def test_measure_parsing(spark):
    cases = {"1.5": 1.5, "1.3843E+03": 1384.3, "-7": -7.0, ".5": 0.5, "1.": 1.0, "inf": float("inf"),
             " 1": None, "1d": None, "0x1p3": None, "abc": None, "": None, "1,0": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_measure("s").alias("v")).collect()}
    assert got == cases
    nan = spark.createDataFrame([("NaN",), ("-nan",)], "s string").select(parse_measure("s")).collect()
    assert all(r[0] != r[0] for r in nan)


def test_blank_and_strip(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t 　",), ("\x1c",), (" a ",)], "s string")
    rows = df.select(is_blank("s").alias("b"), strip("s").alias("t")).collect()
    assert [r.b for r in rows] == [True, True, True, True, False]
    assert rows[4].t == "a"


def test_final_newlines_are_not_numbers(spark):
    rows = spark.createDataFrame([("1.5\n",), ("1.5\r\n",), ("1.5",)], "s string").select(parse_measure("s").alias("x")).collect()
    assert [r.x for r in rows] == [None, None, 1.5]


def test_one_decimal_of_large_values(spark):
    values = [(1e18,), (9e16,), (-9e16,), (2.0**60,), (2.0**50 + 0.25,), (123456789012345.25,), (0.25,)]
    rows = spark.createDataFrame(values, "x double").select(one_decimal("x").alias("s")).collect()
    assert [r.s for r in rows] == ["1000000000000000000.0", "90000000000000000.0", "-90000000000000000.0", "1152921504606846976.0", "1125899906842624.3", "123456789012345.3", "0.3"]
