"""Scalar expressions on hand-made values, compared with the values a reader derives
from the rules (names, keys, codes, rounding)."""

import random

from pyspark.sql import functions as F

from dugout.functions import (
    clean_position,
    full_name,
    handedness,
    norm_name,
    null_tokens_to_null,
    round_binary_half_even,
    round_scaled_half_even,
    strip_id,
    trunc_id,
)


def one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_match_keys_of_known_id_pairs(spark):
    ids = ["sabatcc01", "sabatc.01", "oneilpa01", "o'neipa01", "burneaj01", "burnea.01", "odayda01", "o'dayda01"]
    stripped = one(spark, strip_id("id"), "id string", [(i,) for i in ids])
    truncated = one(spark, trunc_id("id"), "id string", [(i,) for i in ids])
    assert stripped == ["sabatcc01", "sabatc01", "oneilpa01", "oneipa01", "burneaj01", "burnea01", "odayda01",
                        "odayda01"]
    assert truncated == ["sabatc01", "sabatc01", "oneilp01", "oneipa01", "burnea01", "burnea01", "odayda01",
                         "odayda01"]


def test_truncated_key_with_few_digits_or_letters(spark):
    assert one(spark, trunc_id("id"), "id string", [("ab1",), ("zz",), ("123",), ("",)]) == ["ab1", "zz", "23", ""]


def test_full_name_and_normalised_key(spark):
    rows = [(None, "Lee"), ("\tAnn", "Lee\t"), (None, None), ("Ann", None), (" Jo ", "  De la Cruz ")]
    names = one(spark, full_name("f", "l"), "f string, l string", rows)
    assert names == ["Lee", "Ann Lee", "", "Ann", "Jo    De la Cruz"]
    keys = one(spark, norm_name("n"), "n string", [("\tAnn Lee　",), (None,), ("  ÉMILE O'Neil ",)])
    assert keys == ["ann lee", "", "émile o'neil"]


def test_handedness_codes(spark):
    rows = [("L", None), (" R", "S"), ("nan", "L"), (None, None), (" nan ", "R")]
    assert one(spark, handedness("b", "t"), "b string, t string", rows) == [
        "BL/T?", "BR/TS", "B?/TL", "B?/T?", "B?/TR"]


def test_clean_position_folds_outfield_and_keeps_case(spark):
    rows = [("LF",), (" RF ",), ("CF",), ("ss",), ("SS",), ("P",)]
    assert one(spark, clean_position("p"), "p string", rows) == ["OF", "OF", "OF", "ss", "SS", "P"]


def test_null_tokens(spark):
    rows = [("NA",), ("",), ("None",), ("nan",), (" NA",), ("Na",), ("México",), (None,)]
    assert one(spark, null_tokens_to_null("c"), "c string", rows) == [
        None, None, None, None, " NA", "Na", "México", None]


def test_rate_rounding_scales_then_rounds_half_even(spark):
    rows = [(5, 16), (203, 400), (1, 8), (3, 8)]
    got = one(spark, round_scaled_half_even(F.col("h") / F.col("ab"), 3), "h long, ab long", rows)
    assert got == [0.312, 0.507, 0.125, 0.375]


def test_value_rounding_uses_exact_binary_value(spark):
    values = [0.05, 0.15, 0.25, 0.35, -0.05, 2.675, -0.04, 1234567.25]
    rng = random.Random(7)
    values += [round(rng.uniform(-80, 160), 2) for _ in range(3000)]
    got = one(spark, round_binary_half_even("x", 1), "x double", [(v,) for v in values])
    assert got == [round(v, 1) + 0.0 for v in values]
    assert got[:3] == [0.1, 0.1, 0.2]
