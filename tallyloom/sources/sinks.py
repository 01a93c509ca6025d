"""Writers: load-partitioned replacement, append aligned to a target, archives and verified copies."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _sql_type(dtype) -> str:
    return dtype.simpleString()


def register_table(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]) -> str:
    """Register a Parquet table at ``path`` in the session catalog (creating it if new)."""
    name = f"t_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:16]}"
    cols = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'")
    return name


def replace_load(df: DataFrame, path: str, load_id: int, partition_by: Sequence[str] = ("load_id", "tenant_code")
                 ) -> None:
    """Replace every partition of one load with ``df``'s rows, leaving other loads untouched.

    The load's partitions are overwritten as a whole (a static partition overwrite on
    ``load_id``), so a tenant whose files now yield no rows ends with an empty partition and
    a rerun after a stop ends as if the load ran once.
    """
    spark = df.sparkSession
    rows = df.withColumn("load_id", F.lit(load_id).cast("int"))
    data_cols = [c for c in rows.columns if c not in partition_by]
    ordered = rows.select(*data_cols, *partition_by)
    name = register_table(spark, path, ordered.schema, partition_by)
    view = f"v_{uuid.uuid4().hex[:12]}"
    ordered.drop("load_id").createOrReplaceTempView(view)
    rest = [c for c in partition_by if c != "load_id"]
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        spark.sql(f"INSERT OVERWRITE {name} PARTITION (load_id = {int(load_id)}{''.join(', ' + c for c in rest)}) "
                  f"SELECT {', '.join(f'`{c}`' for c in data_cols + rest)} FROM {view}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.catalog.dropTempView(view)


def align_to_target(df: DataFrame, target: StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Columns in the target's order and types: renamed, missing ones NULL, extra ones dropped."""
    renames = renames or {}
    src = {renames.get(c, c): c for c in df.columns}
    return df.select(*[
        (F.col(src[f.name]) if f.name in src else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.fields])


def round_to_millis(c) -> F.Column:
    """Round a timestamp half up to whole milliseconds (500 microseconds round up)."""
    t = F.col(c) if isinstance(c, str) else c
    seconds = F.extract(F.lit("SECOND"), t)
    return t + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.round(seconds, 3) - seconds)


def append_rows(df: DataFrame, path: str) -> None:
    """Append to a Parquet target; existing files are never rewritten."""
    df.write.mode("append").parquet(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000
                ) -> None:
    """Bulk append to a database table in batches; existing rows are never rewritten."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("append").jdbc(url, table, properties=props)
