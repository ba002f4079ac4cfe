import datetime as dt
import decimal

from pyspark.sql import functions as F

from lakeloom.functions import (
    clean_text, day_start, fixed2, full_name, is_blank, month_key, object_keys, parse_review_time,
    parse_ride_time, path_month, ride_key, to_decimal18, utf16_length, whole_hours, zero_if_missing,
)


def one(spark, col, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col.alias("v")).collect()]


def test_clean_text_keeps_letters_space_and_punctuation(spark):
    # Review snippets made up for the test.
    rows = [("\tcafé 5-star!\n",), ("a b",), ("😀😀😀",), ("  It's ok, really?  ",), ("　x ",)]
    assert one(spark, clean_text("s"), rows, "s string") == ["caf star!", "a b", "", "It's ok, really?", "x"]


def test_blank_covers_unicode_space(spark):
    rows = [(None,), ("",), ("  \t",), ("x",)]
    assert one(spark, is_blank("s"), rows, "s string") == [True, True, True, False]


def test_full_name_drops_missing_part(spark):
    rows = [("Ann", "Lee"), ("Bo", None), (None, "Kim")]
    assert one(spark, full_name("a", "b"), rows, "a string, b string") == ["Ann Lee", "Bo", "Kim"]


def test_ride_time_reads_iso_and_day_first(spark):
    rows = [("03/04/2020 10:00",), ("2020-03-04 10:00:00",), ("2020-03-04 10:00",), ("junk",),
            ("31/13/2022 25:61",), ("2022-02-30 10:00:00",), ("3/4/2020 9:05:07",), (None,)]
    got = one(spark, parse_ride_time("s"), rows, "s string")
    assert got == [dt.datetime(2020, 4, 3, 10), dt.datetime(2020, 3, 4, 10), dt.datetime(2020, 3, 4, 10), None,
                   None, None, dt.datetime(2020, 4, 3, 9, 5, 7), None]
    months = one(spark, month_key(parse_ride_time("s")), rows[:2], "s string")
    assert months == ["2020-04", "2020-03"]


def test_review_time_is_strict(spark):
    rows = [("2023-02-01 10:11:12",), ("2023-02-01",), ("bad",), ("31.02.2023",), ("",), (None,)]
    got = one(spark, parse_review_time("s"), rows, "s string")
    assert got == [dt.datetime(2023, 2, 1, 10, 11, 12), dt.datetime(2023, 2, 1), None, None, None, None]


def test_whole_hours_floor_per_rental(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(base, base + dt.timedelta(minutes=90)), (base, base + dt.timedelta(seconds=3599, microseconds=200000)),
            (base, base - dt.timedelta(minutes=30)), (base, base + dt.timedelta(hours=2))]
    got = one(spark, whole_hours("a", "b"), rows, "a timestamp_ntz, b timestamp_ntz")
    assert got == [1, 0, -1, 2]


def test_day_start_is_zone_less_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 3, 22, 1),)], "t timestamp_ntz").select(day_start("t").alias("d"))
    assert df.schema["d"].dataType.typeName() == "timestamp_ntz"
    assert df.first()["d"] == dt.datetime(2024, 5, 3)


def test_fixed2_rounds_half_up(spark):
    assert one(spark, fixed2("x"), [(4.125,), (4.135,), (2.0,), (None,)], "x double") == ["4.13", "4.14", "2.00", None]


def test_decimal_conversion(spark):
    rows = [(0.18,), (float("nan"),), (None,), (1e-7,), (2336.5,)]
    assert one(spark, zero_if_missing("x"), rows, "x double") == [
        decimal.Decimal("0.18"), decimal.Decimal(0), decimal.Decimal(0), decimal.Decimal("1E-7"), decimal.Decimal("2336.5")]
    assert one(spark, to_decimal18("x"), [(1e30,)], "x double") == [None]


def test_ride_key_plain_notation(spark):
    rows = [(0.18, "007", dt.datetime(2021, 4, 6, 20, 35, 28)), (None, None, dt.datetime(2021, 4, 6, 20, 35, 28))]
    got = one(spark, ride_key("s", "r", "d"), rows, "s double, r string, d timestamp_ntz")
    assert got == ["0.180000000000000000_007_2021-04-06 20:35:28", "0.000000000000000000__2021-04-06 20:35:28"]


def test_path_month(spark):
    rows = [("2021-04_date.csv",), ("by_months/2021-05_date.csv",), ("x",)]
    assert one(spark, path_month("p"), rows, "p string") == ["2021-04", "2021-05", "x"]


def test_object_keys_reads_every_record(spark):
    direct = '{"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": "k1"}}},' \
             ' {"s3": {"bucket": {"name": "b"}, "object": {"key": "k2"}}}]}'
    inner = '{"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": "k3"}}}]}'
    wrapped = '{"Records": [{"Sns": {"Message": ' + __import__("json").dumps(inner) + '}}]}'
    rows = [(direct,), ('{"other": 1}',), (wrapped,), ('{"Records": [',), ('{"Records": [{"Sns": {"Message": "{}"}}]}',)]
    got = one(spark, F.transform(object_keys("m"), lambda o: o["key"]), rows, "m string")
    assert got == [["k1", "k2"], [], ["k3"], [], []]


def test_utf16_length_counts_surrogates(spark):
    assert one(spark, utf16_length("s"), [("ok",), ("😀",)], "s string") == [2, 2]
