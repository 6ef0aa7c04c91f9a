"""Requests near arrests: limits of distance and time, ties, and how pairs are counted."""

from __future__ import annotations

from daystar.plans.request_reports import requests_near_arrests

FETCHED = "2025-07-01T00:00:00"


def _tables(spark, folder, arrests, requests):
    spark.createDataFrame([(*row, FETCHED) for row in arrests],
                          "arrest_key string, arrest_date string, x_coord_cd string, y_coord_cd string, fetched_at string"
                          ).write.parquet(f"{folder}/arrest_feed.parquet")
    spark.createDataFrame([(*row, FETCHED) for row in requests],
                          "unique_key bigint, created_date string, x_coordinate_state_plane double, "
                          "y_coordinate_state_plane double, fetched_at string").write.parquet(f"{folder}/request_feed.parquet")


def test_near_requests_are_counted_without_sorting_pairs(spark, scratch):
    days = [f"2025-06-{day:02}" for day in range(1, 29)]
    _tables(spark, scratch, [(day, f"{day}T00:00:00.000", "999", "1000") for day in days] + [("nowhere", days[0], None, "5")], [
        *((100 + i, f"{day}T23:59:59.000", 1999.0, 1000.0) for i, day in enumerate(days)),  # exactly at the limit
        *((200 + i, f"{day}T00:00:00.000", 1999.5, 1000.0) for i, day in enumerate(days)),  # beyond it
        (7, "2025-06-10T12:00:00.000", 999.0, 990.0), (6, "2025-06-10T12:00:00.000", 989.0, 1000.0)])  # equally close
    near = requests_near_arrests(spark, scratch)
    found = {row["arrest_key"]: (row["near_requests"], row["nearest_request"]) for row in near.collect()}
    assert found.pop("nowhere") == (None, None)
    for i, day in enumerate(days):
        close = 10 <= i <= 16  # the week after 10 June
        first = 6 if close else 100 + max(0, i - 7) if i else None
        assert found[day] == (min(i, 7) + 2 * close, first)

    plan = near._jdf.queryExecution().executedPlan().toString().splitlines()
    counting = [line for line in plan if "sum(n#" in line]
    assert counting and not any("SortAggregate" in line for line in counting)
    assert all("period#" in line for line in plan if "Join" in line and "Inner" in line)
