"""Access to the source tables of one migration, stored as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a migration: the raw extracts of the legacy system and the lookup table.
SOURCE_TABLES = (
    "debt_accounts", "debtors", "related_parties", "payments", "invoices", "debt_costs",
    "arrangements", "note_lines", "treatments", "complaints", "extract_files",
    "code_lookups",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).payments`` reads ``payments.parquet``, or is a table given by name."""

    def __init__(self, spark: SparkSession, source_dir: str, **given: DataFrame):
        self.spark = spark
        self.source_dir = source_dir
        self.__dict__.update(given)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Read a lookup or target table from a database; a numeric partition column splits the read."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
