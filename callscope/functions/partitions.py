"""How rows are dealt out over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def deal_out(df: DataFrame, rows: int, *columns: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Bring equal values of ``columns`` together, in enough tasks for about ``rows`` rows.

    The session's number of shuffle partitions stays the same however much
    there is to do; it is kept only while it is large enough.
    """
    tasks = -(-rows // rows_per_task)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *columns) if tasks > usual else df.repartition(*columns)
