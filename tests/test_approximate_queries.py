"""Sketch estimates stay within their documented error bounds of the exact results."""

from seriesflow.queries import issued, summaries
from seriesflow.queries.issued_sql import FORECAST_ERRORS


def is_approximate_quantile(estimate, q, values, rank_error, noise=0):
    if not values:
        return estimate is None
    low, high = (estimate - noise, estimate + noise) if noise else (estimate, estimate)
    rank_lo = sum(v < low for v in values)
    rank_hi = sum(v <= high for v in values)
    n = len(values)
    return (
        rank_lo < rank_hi
        and rank_lo <= (q + rank_error) * n
        and rank_hi >= (q - rank_error) * n
    )


def test_daily_summary(spark, tables):
    result = summaries.approx_daily_summary(spark, tables.path)
    assert result.schema.simpleString() == (
        "struct<day:date,records:bigint,junctions:bigint,ids:bigint,p50:int,p95:int>"
    )
    expected_rows = tables.rows(
        "SELECT CAST(date_time AS DATE) AS day, count(*) AS records, "
        "count(DISTINCT junction) AS junctions, count(DISTINCT id) AS ids, "
        "list(vehicles) FILTER (vehicles IS NOT NULL) AS counts "
        "FROM traffic_counts WHERE date_time IS NOT NULL GROUP BY day ORDER BY day"
    )
    for row, expected in zip(sorted(result.collect()), expected_rows, strict=True):
        assert (row.day, row.records) == (expected["day"], expected["records"])
        for column in ("junctions", "ids"):
            assert abs(row[column] - expected[column]) <= max(
                2, 0.05 * expected[column]
            )
        assert is_approximate_quantile(row.p50, 0.5, expected["counts"], 0.01)
        assert is_approximate_quantile(row.p95, 0.95, expected["counts"], 0.01)


def test_split_time(spark, tables):
    (row,) = summaries.approx_split_time(spark, tables.path).collect()
    timestamps = [record["date_time"] for record in tables.network]
    train_rows = sum(timestamp <= row.cut_time for timestamp in timestamps)
    assert is_approximate_quantile(row.cut_time, 0.8, timestamps, 0.001)
    assert row.asDict() == {
        "records": len(timestamps),
        "cut_time": row.cut_time,
        "train_rows": train_rows,
        "validation_rows": len(timestamps) - train_rows,
    }


def test_error_quantiles(spark, tables):
    result = issued.approx_error_quantiles(spark, tables.path)
    assert result.schema.simpleString() == (
        "struct<lead_hours:bigint,pairs:bigint,p05:double,p50:double,p95:double>"
    )
    expected_rows = tables.rows(
        f"WITH {FORECAST_ERRORS} SELECT lead_hours, list(miss) AS misses FROM errors "
        "WHERE miss IS NOT NULL GROUP BY lead_hours ORDER BY lead_hours"
    )
    for row, expected in zip(sorted(result.collect()), expected_rows, strict=True):
        assert (row.lead_hours, row.pairs) == (
            expected["lead_hours"],
            len(expected["misses"]),
        )
        for estimate, q in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
            assert is_approximate_quantile(
                estimate, q, expected["misses"], 0.01, noise=1e-6
            )
