from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadgrade.errors import InputError
from roadgrade.functions.times import (
    extract_calendar_parts,
    minutes_between,
    parse_time,
)
from roadgrade.operators.cleaning import parse_times

EXPECTED_TIMESTAMPS = {
    "2019-03-17": datetime(2019, 3, 17),
    "2019-03-17 08:15": datetime(2019, 3, 17, 8, 15),
    "2019-03-17T08:15:09": datetime(2019, 3, 17, 8, 15, 9),
    "2019-03-17 08:15:09.5": datetime(2019, 3, 17, 8, 15, 9, 500000),
    "2019-03-17 08:15:09.123456789": datetime(2019, 3, 17, 8, 15, 9, 123456),
    "20190317T081509": datetime(2019, 3, 17, 8, 15, 9),
    "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
    "2019-02-29": None,
    "0000-01-01": None,
    "2019-03-17 24:00": None,
    "2019-03-17 08:15:60": None,
    "2019-03-17 08:15:00+02:00": None,
    "2019-03-17 08:15:00.1234567890": None,
    "2019-03-17\n": None,
    "2019-03": None,
    "２０１９-03-17": None,
    None: None,
}


def test_parse_time_accepts_only_supported_formats(spark):
    input_df = spark.createDataFrame(
        [(text,) for text in EXPECTED_TIMESTAMPS], "text string"
    )
    parsed = (
        input_df.withColumn("time", parse_time(F.col("text"))).toArrow().to_pydict()
    )
    assert dict(zip(parsed["text"], parsed["time"])) == EXPECTED_TIMESTAMPS


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2020-03-08 01:30:00", "2020-03-08 03:30:30", 120.5),
        ("2020-03-08 02:30:00", "2020-03-08 03:00:00", 30.0),
        ("2020-11-01 03:00:00", "2020-11-01 00:00:00", -180.0),
    ],
)
def test_minutes_between_ignores_dst_transitions(spark, start, end, minutes):
    duration = minutes_between(parse_time(F.lit(start)), parse_time(F.lit(end)))
    assert spark.range(1).select(duration).first()[0] == minutes


def test_calendar_parts_start_week_on_monday(spark):
    monday_df = (
        spark.range(1)
        .withColumns(extract_calendar_parts(parse_time(F.lit("2020-01-06 07:00")), "t"))
        .drop("id")
    )
    assert monday_df.first().asDict() == {
        "t_year": 2020,
        "t_month": 1,
        "t_day": 6,
        "t_hour": 7,
        "t_weekday": 0,
    }


def test_strict_parsing_rejects_invalid_timestamps_but_allows_nulls(spark):
    parse_times(
        spark.createDataFrame([(None,), ("2020-01-01",)], "t string"),
        ["t"],
        strict=True,
    )
    with pytest.raises(InputError, match="soon"):
        parse_times(spark.createDataFrame([("soon",)], "t string"), ["t"], strict=True)
