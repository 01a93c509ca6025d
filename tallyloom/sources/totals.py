"""Control totals kept next to the loads they describe.

Totals are observed while a table is written, so that they cost no second scan and describe exactly the rows that
were stored. A ledger keeps them by load and only grows; a repeated load's newest entry counts.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.audit import Metric, metric_columns

ENTRY = "load_id int, table_name string, result_column string, value decimal(38,2), recorded_ns long"


def write_with_totals(tables: dict[str, tuple[DataFrame, Sequence[Metric]]], root: str, ledger_path: str, load_id: int) -> None:
    """Write each table to ``root``/load_id=N/name and record its metrics.

    The totals of all tables are recorded at once, after the last write: a load that stops midway has none. A repeated
    load replaces its tables.
    """
    entries = []
    for name, (rows, metrics) in tables.items():
        seen = Observation()
        rows.observe(seen, *metric_columns(rows, metrics)).write.mode("overwrite").parquet(f"{root}/load_id={load_id}/{name}")
        entries += [(load_id, name, m.result, seen.get[f"m{i}"]) for i, m in enumerate(metrics)]
    now = time.time_ns()
    spark = next(iter(tables.values()))[0].sparkSession
    spark.createDataFrame([(*e, now) for e in entries], ENTRY).coalesce(1).write.mode("append").parquet(ledger_path)


def recorded_totals(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The totals of every load as last recorded: load_id, table_name, result_column, value."""
    entries = spark.read.schema(ENTRY).parquet(ledger_path)
    newest = entries.groupBy("load_id").agg(F.max("recorded_ns").alias("recorded_ns"))
    return entries.join(newest, ["load_id", "recorded_ns"]).select("load_id", "table_name", "result_column", "value")


def compare_loads(totals: DataFrame, earlier: int, later: int) -> DataFrame:
    """Two loads' totals side by side with the change; a total that one of them lacks is NULL there, and so is the change."""
    def of(load: int, name: str) -> DataFrame:
        return totals.where(F.col("load_id") == load).select("table_name", "result_column", F.col("value").alias(name))

    return of(earlier, "earlier").join(of(later, "later"), ["table_name", "result_column"], "full").withColumn(
        "change", (F.col("later") - F.col("earlier")).cast("decimal(38,2)"))
