from pyspark.sql import functions as F

from shoplens.functions import payloads
from shoplens.functions.text import contains_all_tokens, is_date_text, is_datetime_text, mask_phone, parse_amount, tokens
from shoplens.functions.timeparts import utc_date_of_millis, utc_hour_of_millis
from shoplens.operators.sales import age_years
from shoplens.operators.search import age_band, share


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first()["x"]


def test_mask_phone(spark):
    # invented phone numbers for the test
    df = spark.createDataFrame([("13812341393",), ("12345",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(mask_phone("t")).collect()]
    assert got == ["138****1393", "123****", "****", None]


def test_parse_amount(spark):
    df = spark.createDataFrame([("12.50",), (" 7 ",), ("",), ("N/A",), (None,), ("3.456",)], "t string")
    got = [r[0] for r in df.select(parse_amount("t").cast("string")).collect()]
    assert got == ["12.50", "7.00", None, None, None, "3.46"]


def test_date_time_checks(spark):
    df = spark.createDataFrame([("2025-03-10 05:06:07",), ("2025/03/10 05:06:07",), ("2025-03-10",),
                                ("2025-02-30 01:00:00",), (None,)], "t string")
    assert [r[0] for r in df.select(is_datetime_text("t")).collect()] == [True, False, False, False, False]
    d = spark.createDataFrame([("2000-01-01",), ("0000-00-00",), ("2000-1-1",), (None,)], "t string")
    assert [r[0] for r in d.select(is_date_text("t")).collect()] == [True, False, False, False]


def test_utc_parts(spark):
    assert str(one(spark, utc_date_of_millis(F.lit(1705276800000)))) == "2024-01-15"
    assert one(spark, utc_hour_of_millis(F.lit(1705276800000))) == "00"
    assert one(spark, utc_hour_of_millis(F.lit(1705276800000 - 1))) == "23"


def test_age_years_ticks_over_before_birthday(spark):
    assert one(spark, age_years(F.lit("2000-01-01"), F.to_date(F.lit("2019-12-28")))) == 20
    assert one(spark, age_years(F.lit("0000-00-00"), F.to_date(F.lit("2019-12-28")))) is None


def test_age_bands(spark):
    df = spark.createDataFrame([(0,), (19,), (20,), (29,), (30,), (None,)], "a int")
    assert [r[0] for r in df.select(age_band(F.col("a"))).collect()] == [
        "under_20", "under_20", "20_to_29", "20_to_29", "30_and_over", None]


def test_share_rounds_half_up(spark):
    df = spark.createDataFrame([(23, 80), (1, 3), (0, 0), (2, 3)], "c long, t long")
    assert [r[0] for r in df.select(share(F.col("c"), F.col("t"))).collect()] == [28.8, 33.3, 0.0, 66.7]


def test_tokens_and_match(spark):
    df = spark.createDataFrame([("Widget RED",), ("red",), ("wid",), ("",), ("红色widget　Red-2",)], "name string")
    kw = tokens(F.lit("red widget"))
    got = [r[0] for r in df.select(contains_all_tokens(tokens("name"), kw)).collect()]
    assert got == [True, False, False, False, True]
    assert one(spark, tokens(F.lit("红色widget　Red-2"))) == ["红", "色", "widget", "red", "2"]
    empty = [r[0] for r in df.select(contains_all_tokens(tokens("name"), tokens(F.lit("  ")))).collect()]
    assert not any(empty)


def test_previous_day_crosses_leap_day(spark):
    from shoplens.functions.timeparts import previous_day

    assert str(one(spark, previous_day(F.to_date(F.lit("2024-03-01"))))) == "2024-02-29"


def test_text_that_closes_the_array_around_it_is_no_message(spark):
    # deliberately malformed bodies, and valid ones with brackets inside
    texts = ['{"mid":"a","ts":1},{}]{}', '{"mid":"a","ts":1} ,{}]{"b":2}', '{"mid":"a]","ts":1}', '{"mid":"a","ts":1,"x":[1,[2]]}', '{"mid":"a","ts":1}']
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, value string")
    usable = frame.where(payloads.reject_reason("value", payloads.decode("value", payloads.STARTUP_FIELDS)).isNull())
    assert sorted(r.i for r in usable.collect()) == [2, 3, 4]


def test_age_in_the_year_before_the_birthday_is_zero(spark):
    born = spark.createDataFrame([("2025-03-20",), ("2024-03-17",), ("2020-01-01",), ("x",)], "b string")
    assert [r[0] for r in born.select(age_years("b", F.to_date(F.lit("2025-03-17")))).collect()] == [0, 1, 5, None]
