"""Column functions against hand-worked cases and a brute-force Python version."""

import datetime as dt
import unicodedata

import pytest

from lakemart import functions as lf


def apply(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(fn("v")).collect()]


NORMALIZE_CASES = [
    ("  São \t Paulo\n", "sao paulo"),
    ("a\xa0b\x1cc", "a b c"),
    ("4º Centenário", "4o centenario"),
    ("d´Oeste", "d oeste"),
    ("´a", " a"),
    ("Straße Łódź", "straße łodz"),
    ("   ", ""),
    ("", ""),
    (None, None),
    ("São Paulo", "sao paulo"),
    ("ÁGUA BRANCA", "agua branca"),
]


def test_normalize_text_cases(spark):
    got = apply(spark, lf.normalize_text, [c[0] for c in NORMALIZE_CASES])
    assert got == [c[1] for c in NORMALIZE_CASES]


def test_normalized_text_is_plain_over_latin_and_whitespace(spark):
    chars = [chr(c) for c in range(0x20, 0x250)] + [chr(c) for c in (0x85, 0x1680, 0x2000, 0x2028, 0x202F,
                                                                     0x3000, 0x1E9E, 0xFB01, 0xFF21)]
    values = [f" x{c}y{c} " for c in chars] + [c * 3 for c in chars]
    got = apply(spark, lf.normalize_text, values)
    for value, text in zip(values, got):
        assert text == text.lower(), value
        assert not any(unicodedata.combining(c) for c in text), value
        assert set(filter(str.isspace, text)) <= {" "}, value
    folded = dict(zip(chars, got))
    assert [folded[c] for c in "ÀçÑőŽ\u2028ﬁＡ"] == [
        "xaya", "xcyc", "xnyn", "xoyo", "xzyz", "x y", "xfiyfi", "xaya"]


def test_normalize_is_not_always_idempotent(spark):
    once = apply(spark, lf.normalize_text, ["´a"])
    twice = apply(spark, lf.normalize_text, once)
    assert once == [" a"] and twice == ["a"]


def test_squeeze_whitespace(spark):
    values = [" a \t\r\n b  c  ", "Já\x1c\x1dé", "   ", None, "x  y 👍"]
    got = apply(spark, lf.squeeze_whitespace, values)
    assert got == ["a b c", "Já é", "", None, "x y 👍"]
    assert apply(spark, lf.squeeze_whitespace, got) == got


def test_fold_accents(spark):
    values = ["ótimo NÃO", "º´", "ß ł đ 😡", "Line\r\nBreak", None]
    got = apply(spark, lf.fold_accents, values)
    assert got == ["otimo NAO", "o ", "ß ł đ 😡", "Line\r\nBreak", None]
    assert apply(spark, lf.fold_accents, got) == got


def test_pad_zip_prefix(spark):
    got = apply(spark, lf.pad_zip_prefix, [1234, 1234567, None, 29462, 1006], "bigint")
    assert got == ["01234", "12345", None, "29462", "01006"]


TIMESTAMP_CASES = [
    ("2018-01-02\u0085", dt.datetime(2018, 1, 2)), ("2018-01-02 03:04:05\n", dt.datetime(2018, 1, 2, 3, 4, 5)),
    ("\u20282018-01-02\u2028", dt.datetime(2018, 1, 2)), ("2018-01-02\n\nx", None),
    ("2018-01-02 03:04:05", dt.datetime(2018, 1, 2, 3, 4, 5)),
    ("2018-01-02", dt.datetime(2018, 1, 2)),
    ("  2018-01-02T03:04:05.5 ", dt.datetime(2018, 1, 2, 3, 4, 5, 500000)),
    ("2018-01-02 03:04:05.123456", dt.datetime(2018, 1, 2, 3, 4, 5, 123456)),
    ("2018-02-30 00:00:00", None),
    ("2018-13-01", None),
    ("2018-01-02 24:00:00", None),
    ("2018-01-02 03:04:05.1234567", None),
    ("02/01/2018 03:04", None),
    ("not a date", None),
    ("N/D", None),
    ("-", None),
    ("0000-00-00 00:00:00", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_coerce_timestamp_cases(spark):
    got = apply(spark, lf.coerce_timestamp, [c[0] for c in TIMESTAMP_CASES])
    assert got == [c[1] for c in TIMESTAMP_CASES]


def test_delivered_flag(spark):
    assert apply(spark, lf.delivered_flag, ["2018-01-01", "", "junk", None]) == [1, 1, 1, 0]


def test_day_and_second_differences_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(dt.datetime(2017, 10, 14, 23, 59), dt.datetime(2017, 10, 15, 0, 1))],
                                   "a timestamp_ntz, b timestamp_ntz")
        row = df.select(lf.calendar_days_between("a", "b"), lf.wallclock_seconds_between("a", "b")).first()
        assert tuple(row) == (1, 120.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("value,cents", [(12.34, 1234), (0.1, 10), (-5.5, -550), (None, None)])
def test_money_cents(spark, value, cents):
    assert apply(spark, lf.cents, [value], "double") == [cents]
