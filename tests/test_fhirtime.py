import datetime as dt

from pyspark.sql import functions as F

from carewright.functions import fhirtime as ft


def _point(spark, text):
    return spark.createDataFrame([(text,)], "v string").select(ft.point(F.col("v")).alias("i")).first()["i"]


def test_offset_converts_to_utc_and_keeps_local_day(spark):
    i = _point(spark, "2019-12-31T23:30:00-05:00")
    assert i["start_utc"] == dt.datetime(2020, 1, 1, 4, 30)
    assert i["end_utc"] == i["start_utc"]
    assert i["start_day"] == dt.date(2019, 12, 31)


def test_partial_values_span_first_to_last_millisecond(spark):
    y = _point(spark, "2019")
    assert y["start_utc"] == dt.datetime(2019, 1, 1)
    assert y["end_utc"] == dt.datetime(2019, 12, 31, 23, 59, 59, 999000)
    m = _point(spark, "2020-02")
    assert m["end_day"] == dt.date(2020, 2, 29)
    d = _point(spark, "2016-12-31")
    assert d["end_utc"] == dt.datetime(2016, 12, 31, 23, 59, 59, 999000)


def test_sub_millisecond_digits_dropped_and_bad_text_is_null(spark):
    assert _point(spark, "2019-05-04T10:00:00.123456Z")["start_utc"] == dt.datetime(2019, 5, 4, 10, 0, 0, 123000)
    assert _point(spark, "2019-02-30") is None
    assert _point(spark, "soon") is None
    assert _point(spark, None) is None


def test_age_and_range_from_birth(spark):
    df = spark.createDataFrame([(dt.date(1970, 6, 15),)], "b date")
    age = F.struct(F.lit(40).cast("decimal(28,8)").alias("value"), F.lit("a").alias("unit"), F.lit(None).cast("string").alias("code"))
    i = df.select(ft.age_interval(age, F.col("b")).alias("i")).first()["i"]
    assert i["start_utc"] == dt.datetime(2010, 6, 15)
    assert i["end_utc"] == dt.datetime(2011, 6, 14, 23, 59, 59, 999000)


def test_period_with_open_end(spark):
    df = spark.createDataFrame([("2019-06-01", None)], "s string, e string")
    i = df.select(ft.period(F.struct(F.col("s").alias("start"), F.col("e").alias("end"))).alias("i")).first()["i"]
    assert i["start_utc"] == dt.datetime(2019, 6, 1) and i["end_utc"] is None


def test_whole_years_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], "b date")
    r = df.select(
        ft.whole_years(F.col("b"), F.lit(dt.date(2019, 2, 28))).alias("a"),
        ft.whole_years(F.col("b"), F.lit(dt.date(2019, 3, 1))).alias("c"),
    ).first()
    assert (r["a"], r["c"]) == (18, 19)
