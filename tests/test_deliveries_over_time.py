"""Bursts of deliveries and files per period, for small cases worked by hand. All records are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from mimeaccord.operators import delivery, estimates


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0, month: int = 3) -> datetime:
    return datetime(2024, month, day, hour, minute, second, tzinfo=timezone.utc)


def test_silence_of_exactly_the_gap_ends_no_burst(spark):
    rows = [("a", at(1, 0, 0, 30)), ("a", at(1, 1, 0, 30)), ("a", at(1, 2, 0, 31)), ("a", at(1, 2, 0, 31)), ("b", at(1, 1)), ("b", None), (None, at(9))]
    found = delivery.delivery_sessions(spark.createDataFrame(rows, "tool string, received_at timestamp"), gap_minutes=60)
    assert sorted(map(tuple, found.select("tool", "records", "silent_seconds").collect()), key=str) == [
        ("a", 2, 3601), ("a", 2, None), ("b", 1, None), (None, 1, None)]
    with pytest.raises(ValueError):
        delivery.delivery_sessions(found, gap_minutes=0)


def test_stored_sketches_count_any_span(spark):
    rows = [("p1", at(1)), ("p1", at(2)), ("p2", at(2)), ("p2", at(5, month=5)), ("p3", at(6, month=5)), ("p9", None)]
    days = estimates.daily_file_sketches(spark.createDataFrame(rows, "path string, received_at timestamp"))
    months = {r["period"]: (r["files"], r["returning"]) for r in estimates.files_by_period(days).collect()}
    assert months == {date(2024, 3, 1): (2, 0), date(2024, 5, 1): (2, 1), None: (1, 0)}
    years = {r["period"]: r["files"] for r in estimates.files_by_period(days, "year").collect()}
    assert years == {date(2024, 1, 1): 3, None: 1}


def test_many_files_are_counted_within_a_percent(spark):
    records = spark.range(400_000).selectExpr("concat('/f', id % 300000) AS path", "timestamp'2024-03-01 00:00:00' + make_interval(0, 0, 0, int(id DIV 100000)) AS received_at")
    month = estimates.files_by_period(estimates.daily_file_sketches(records)).first()
    assert abs(month["files"] - 300_000) < 3_000
