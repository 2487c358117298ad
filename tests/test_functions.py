from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starmill.functions import dates, money, text


def evaluate(spark, function, dtype, values):
    array_col = F.array(*(F.lit(value).cast(dtype) for value in values))
    df = spark.range(1).select(F.explode(array_col).alias("value"))
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


def test_date_key_round_trip(spark):
    dates_df = spark.range(-30000, 60000).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("day")
    )
    assert dates_df.where(
        ~dates.key_to_date(dates.date_key("day")).eqNullSafe(F.col("day"))
    ).isEmpty()
    assert evaluate(spark, dates.date_key, "date", ["2024-01-05", None]) == [
        20240105,
        None,
    ]


def test_invalid_date_key_returns_null(spark):
    keys = [
        20241399,
        20240431,
        20230229,
        20240100,
        20240001,
        0,
        -20240105,
        100000101,
        None,
    ]
    assert evaluate(spark, dates.key_to_date, "int", keys) == [None] * len(keys)


def test_strict_conversion_raises_on_invalid_date_key(spark):
    assert evaluate(spark, dates.strict_key_to_date, "int", [20240229, None]) == [
        date(2024, 2, 29),
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="20241399"):
        evaluate(spark, dates.strict_key_to_date, "int", [20241399])


def test_text_key_must_be_exactly_eight_digits(spark):
    # Synthetic malformed date keys.
    malformed_keys = [
        "n/d",
        "",
        " 20240105",
        "20240105\n",
        "+2240105",
        "2240105",
        "020240105",
        "２０２４０１０５",
    ]
    assert (
        evaluate(spark, dates.text_key_to_date, "string", ["20240105", *malformed_keys])
        == [date(2024, 1, 5)] + [None] * 8
    )


def test_month_numbers_are_consecutive_across_years(spark):
    december, january = evaluate(
        spark, dates.month_number, "date", ["2023-12-31", "2024-01-01"]
    )
    assert january == december + 1
    assert (
        evaluate(spark, dates.month_start, "int", [december])
        == [dates.month_start_date(december)]
        == [date(2023, 12, 1)]
    )


def test_money_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    amounts = [
        "3.125",
        "-3.125",
        "3.124999",
        "9999999999999999.994",
        "9999999999999999.995",
    ]
    expected = [
        Decimal("3.13"),
        Decimal("-3.13"),
        Decimal("3.12"),
        Decimal("9999999999999999.99"),
        None,
    ]
    assert evaluate(spark, money.to_money, "decimal(37,6)", amounts) == expected


def test_length_counts_utf16_code_units(spark):
    texts = ["", " é ", "e\N{COMBINING ACUTE ACCENT}", "🛒", None]
    assert evaluate(spark, text.utf16_length, "string", texts) == [0, 3, 2, 2, None]


def test_normalizes_emails_and_phone_numbers(spark):
    # Synthetic email addresses and phone numbers.
    emails = evaluate(
        spark,
        text.comparable_email,
        "string",
        [" AÉ@X.test ", "\ta@x.test", "nobody", None],
    )
    assert emails == ["aÉ@x.test", "\ta@x.test", None, None]
    assert evaluate(
        spark, text.comparable_phone, "string", ["(0) 555-0001", "555-0001"]
    ) == ["05550001", None]
