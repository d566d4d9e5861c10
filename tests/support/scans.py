"""Read scan metrics from an executed query plan."""

from pyspark.sql import DataFrame


def count_scanned_rows(df: DataFrame) -> int:
    """Run a plan with one scan and no shuffle, and count the rows read after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
