from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr

from swipelink.functions import times
from tests.helpers import collect_as_map


def assert_column_results(
    spark, column_fn, expected: dict, kind: str = "string"
) -> None:
    df = spark.createDataFrame([(value,) for value in expected], f"value {kind}")
    assert (
        collect_as_map(
            df.withColumn("result", column_fn(col("value"))), "value", "result"
        )
        == expected
    )


@pytest.fixture(params=["true", "false"], autouse=True)
def with_and_without_ansi_mode(request, spark):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_day_uses_first_ten_characters(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29T23:00:00-05:00", "2024-02-29junk"], date(2024, 2, 29)
    )
    invalid = dict.fromkeys(
        [
            None,
            "",
            "2025-02-29",
            " 2024-02-29",
            "2024-2-29",
            "0000-01-01",
            "20240229",
            "٢٠٢٤-٠٢-٢٩",
        ]
    )
    assert_column_results(spark, times.parse_day, valid | invalid)


def test_parses_time_of_day_formats(spark):
    time_parts = {
        "2:30": (2, 30),  # falls in the session time zone's DST gap on this date
        " 21:05:07 ": (21, 5, 7),
        "9:05:07.25": (9, 5, 7, 250_000),
        "09:05 PM": (21, 5),
        "12:10 am": (0, 10),
        "12:10:01.5 Pm": (12, 10, 1, 500_000),
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "24:00",
            "9:5",
            "9:05:60",
            "9:05.5",
            "0:10 AM",
            "13:00 PM",
            "9:05PM",
            "\t9:05",
            "9:05\n",
        ]
    )
    valid = {text: datetime(2025, 3, 9, *parts) for text, parts in time_parts.items()}
    assert_column_results(
        spark,
        lambda time_col: times.at_time_of_day(expr("DATE '2025-03-09'"), time_col),
        valid | invalid,
    )


def test_parse_time_normalizes_offsets_to_utc(spark):
    valid = {
        "2025-03-09": datetime(2025, 3, 9),
        " 2025-03-09 02:30 ": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30Z": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T02:30:00.000001+05:30": datetime(2024, 12, 31, 21, 0, 0, 1),
        "2025-03-09 06:00-18:00": datetime(2025, 3, 10),
    }
    invalid = [
        None,
        "junk",
        "2025-03-09Z",
        "2025-03-09 2:30",
        "2025-03-09 24:00",
        "2025-03-09 02:30+18:01",
    ]
    invalid += [
        "2025-02-30 10:00+01:00",
        "2025-03-09 02:30:00.1234567",
        "0001-01-01 00:00+01:00",
        "9999-12-31 23:30-01:00",
    ]
    assert_column_results(spark, times.parse_time, valid | dict.fromkeys(invalid))


def test_parse_time_can_ignore_offsets_or_convert_to_target_time_zone(spark):
    texts = ["2025-07-01T10:00+04:00", "2025-07-01T10:00Z", "2025-07-01T10:00"]
    assert_column_results(
        spark,
        lambda text: times.parse_time(text, None),
        dict.fromkeys(texts, datetime(2025, 7, 1, 10)),
    )
    paris_times = {
        text: datetime(2025, 7, 1, hour) for text, hour in zip(texts, (8, 12, 10))
    }
    assert_column_results(
        spark, lambda text: times.parse_time(text, "Europe/Paris"), paris_times
    )


def test_epoch_milliseconds(spark):
    expected = {
        1_741_600_800_123: datetime(2025, 3, 10, 10, 0, 0, 123_000),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999_000),
        -62_135_596_800_000: datetime.min,
        -62_135_596_800_001: None,
        253_402_300_800_000: None,
        2**63 - 1: None,
        None: None,
    }
    assert_column_results(spark, times.from_epoch_millis, expected, kind="long")


def test_time_buckets_are_clock_aligned_before_and_after_epoch(spark):
    expected = {
        "2025-03-09 02:44:59.999999": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:45": datetime(2025, 3, 9, 2, 45),
        "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 45),
    }
    assert_column_results(
        spark,
        lambda text: times.time_bucket_start(times.parse_time(text), 900),
        expected,
    )
