import datetime as dt
import math

from pyspark.sql import functions as F

from viewpulse.functions.casts import to_bigint, to_boolean, to_float, to_int
from viewpulse.functions.geo import geo_point, geo_problem

UTC = dt.timezone.utc


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r["o"] for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_int_rule(spark):
    got = one_col(spark, ["12", "12.7", "-3", "+4", "1700000000000", "2147483648", " 5",
                          "1e3", "null", "", "abc", "-0.5"], to_int)
    assert got == [12, 12, -3, 4, None, None, None, None, None, None, None, 0]


def test_bigint_rule(spark):
    got = one_col(spark, ["3007323983", "w-00000a1", "9223372036854775807",
                          "9223372036854775808", "12.9", "null"], to_bigint)
    assert got == [3007323983, None, 9223372036854775807, None, 12, None]


def test_boolean_rule(spark):
    got = one_col(spark, ["true", "FALSE", "True", "1", "yes", "t", "null", None], to_boolean)
    assert got == [True, False, True, None, None, None, None, None]


def test_float_rule(spark):
    got = one_col(spark, ["12.5", "-3", "NaN", "nan", "null", "", " 1", "41.0086123", "Infinity"],
                  to_float)
    assert got[0] == 12.5 and got[1] == -3.0 and math.isnan(got[2])
    assert got[3:7] == [None, None, None, None]
    assert abs(got[7] - 41.008614) < 1e-6
    assert got[8] is None


def test_geo_point(spark):
    df = spark.createDataFrame(
        [(1, 41.5, -91.25), (2, 95.0, 0.0), (3, None, 0.0), (4, 0.0, 0.0),
         (5, 0.0001, -180.0), (6, float("nan"), 1.0), (7, 51.65376, -118.64923)],
        "i int, lat float, lon float")
    got = {r["i"]: (r["g"], r["p"]) for r in df.select(
        "i", geo_point(F.col("lat"), F.col("lon")).alias("g"),
        geo_problem(F.col("lat"), F.col("lon")).alias("p")).collect()}
    assert got[1] == ("41.5,-91.25", None)
    assert got[2] == (None, "out_of_range")
    assert got[3] == (None, "missing")
    assert got[4] == ("0.0,0.0", None)
    assert got[5] == ("0.0001,-180.0", None)
    assert got[6] == (None, "missing")
    assert got[7] == ("51.65376,-118.64923", None)
