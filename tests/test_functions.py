"""Parsing rules on raw text values made up for the test, odd values included."""

import datetime as dt

from lapsewatch.functions.dates import parse_date
from lapsewatch.functions.text import clean_label, in_words, is_blank, parse_number, ACTIVE_STATUS_WORDS


def test_parse_date_formats_and_odd_values(spark):
    rows = [("2024-06-05",), (" 2024-06-05 ",), ("05/06/2024",), ("09/29/2023",), ("29/02/2024",), ("30/02/2024",),
            ("27-aug-24",), ("27-AUG-24",), ("2023-02-30",), ("NA",), ("",), ("-",), (None,), ("1 hr",), ("5/6/2024",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s STRING").select(parse_date("s")).collect()]
    assert got == [dt.date(2024, 6, 5), dt.date(2024, 6, 5), dt.date(2024, 6, 5), dt.date(2023, 9, 29), dt.date(2024, 2, 29),
                   None, dt.date(2024, 8, 27), dt.date(2024, 8, 27), None, None, None, None, None, None, dt.date(2024, 6, 5)]


def test_parse_date_without_month_first(spark):
    got = spark.createDataFrame([("09/29/2023",), ("05/06/2024",)], "s STRING").select(parse_date("s", month_first=False)).collect()
    assert [r[0] for r in got] == [None, dt.date(2024, 6, 5)]


def test_usual_dates_are_read_without_patterns(spark):
    assert "DATE" in str(parse_date("s")).split("try_to_timestamp")[0]
    rows = [("31/12/2024",), ("12/31/2024",), ("1/2/2024",), ("00/01/2024",), ("31-Nov-24",), ("30-nov-24",), ("01-Xyz-24",), ("01-anf-24",), ("2024-01-01\n",),
            ("2024-1-1",), ("1/2/24",), ("2024-13-01",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s STRING").select(parse_date("s")).collect()]
    assert got == [dt.date(2024, 12, 31), dt.date(2024, 12, 31), dt.date(2024, 2, 1), None, None, dt.date(2024, 11, 30), None, None, None, None, None, None]


def test_parse_number(spark):
    rows = [("123",), ("1,234,567",), (" -12.5 ",), ("7466.14",), ("Yes",), ("1 hr",), ("NA",), (None,), ("12,34",), ("+3",), (".5",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s STRING").select(parse_number("s")).collect()]
    assert got == [123.0, 1234567.0, -12.5, 7466.14, None, None, None, None, None, 3.0, 0.5]


def test_blank_clean_and_words(spark):
    df = spark.createDataFrame([(" Active ",), ("APPROVED",), ("Dormant",), (None,), (" n/a ",), ("1",)], "s STRING")
    out = df.select(is_blank("s").alias("b"), clean_label("s").alias("c"), in_words("s", ACTIVE_STATUS_WORDS).alias("w")).collect()
    assert [r.b for r in out] == [False, False, False, True, True, False]
    assert [r.c for r in out] == ["Active", "APPROVED", "Dormant", None, None, "1"]
    assert [r.w for r in out] == [1, 1, 0, 0, 0, 1]
