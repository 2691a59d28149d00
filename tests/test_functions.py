import datetime as dt
import decimal

from pyspark.sql import functions as F

from tessera import functions
from tessera.functions import (
    calendar_columns,
    map_modality,
    normalize_text,
    parse_day_first_date,
    parse_day_first_timestamp,
    parse_integer,
    parse_locale_amount,
    strip_text,
    trailing_month_window,
    zero_pad_code,
)


def _eval(spark, expr_fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_strip_removes_tabs_and_no_break_spaces(spark):
    assert _eval(spark, strip_text, ["\t  ab c  \n", "   ", None]) == ["ab c", None, None]
    assert _eval(spark, normalize_text, [" joão ", "straße"]) == ["JOÃO", "STRASSE"]


def test_modality_mapping_keeps_lost_accents_unmapped(spark):
    got = _eval(spark, map_modality, ["Crédito", " debito", "CREDITO", "Cr?dito", "0", "", None, "DÉBITO"])
    assert got == ["CREDITO", "DEBITO", "CREDITO", None, None, None, None, "DEBITO"]


def test_zero_padding_never_truncates(spark):
    assert _eval(spark, zero_pad_code, ["7", "-7", "12345", None, " 532 ", "0532"]) == \
        ["0007", "-007", "12345", None, "0532", "0532"]


def test_day_first_dates_and_times(spark):
    assert _eval(spark, parse_day_first_date, ["1/2/2025", "31/02/2025", "2025-02-01", "5/3/2020"]) == \
        [dt.date(2025, 2, 1), None, None, dt.date(2020, 3, 5)]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = _eval(spark, parse_day_first_timestamp,
                    ["04/11/2018 00:30:00", "31/11/2025 10:00:00", "01/02/2025", "1/2/2025 3:04:05", "1/2/2025 1:00:60"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2018, 11, 4, 0, 30), None, None, dt.datetime(2025, 2, 1, 3, 4, 5), None]


def test_integral_numbers(spark):
    assert _eval(spark, parse_integer, ["3.0", "3.5", "x", "03", " 3", "", "99999999999999999999"]) == \
        [3, None, None, 3, 3, None, None]


def test_locale_amounts(spark):
    got = _eval(spark, parse_locale_amount, ["12.5", "1,005", "abc", "1.234,56", "-7,25", "", "99999999999999,00"])
    assert got == [decimal.Decimal("125.00"), decimal.Decimal("1.01"), None, decimal.Decimal("1234.56"),
                   decimal.Decimal("-7.25"), None, None]


def test_iso_week_within_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 29),), (dt.date(2025, 1, 5),)], "d date")
    cols = calendar_columns("d")
    rows = df.select(cols["num_semana_ano"], cols["num_dia_semana"], cols["flg_fim_semana"], cols["num_ano"]).collect()
    assert [tuple(r) for r in rows] == [(1, 1, False, 2025), (1, 7, True, 2025)]


def test_window_is_the_same_for_first_and_last_day_of_month():
    assert trailing_month_window(dt.date(2026, 1, 1)) == trailing_month_window(dt.date(2026, 1, 31)) == \
        (dt.date(2025, 10, 1), dt.date(2026, 1, 1))


def test_checks_on_raw_text_agree_with_the_parsers(spark):
    values = [None, "", " ", "3", " 3.0\n", "3.5", "+", ".0", ".", "9223372036854775807", "9223372036854775808",
              "0000000000000000000000012", " 1/2/2025 3:04:05 ", "31/02/2025 01:01:01", "2025-01-02 01:01:01", "1/2/2025"]
    df = spark.createDataFrame([(v,) for v in values], "c string").select(
        (functions.has_text("c") == functions.strip_text("c").isNotNull())
        & (functions.is_integer("c") == functions.parse_integer("c").isNotNull())
        & (functions.is_day_first_timestamp("c") == functions.parse_day_first_timestamp("c").isNotNull()))
    assert all(row[0] for row in df.collect())


def test_amounts_out_of_bounds_from_14_characters_on(spark):
    values = ["9999999999999", "99999999999999", "9999999999999,99", "9999999999999,999", "1.234.567.890,12", "abcdefghijklmnop", None]
    assert _eval(spark, functions.amount_out_of_bounds, values) == [False, True, False, True, False, False, False]
