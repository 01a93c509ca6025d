"""Parent rows and the rows that hang on them, written as tables of their own that an id links."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .keys import assign_keys


def write_linked(rows: DataFrame, order: Sequence[Column], id_name: str, path: str,
                 tables: dict[str, Callable[[DataFrame], DataFrame]]) -> dict[str, DataFrame]:
    """Give every row an id once, then write each of ``tables`` from those rows; returns them read back.

    ``tables`` maps a table's name to what makes its rows, parents and children alike, from the rows
    with their ids. The sources are read once, for the rows; every table sees the same ids. ``order``
    has to be total, so a rerun gives the same ids.
    """
    keyed = assign_keys(rows, order, id_name)
    for name, build in tables.items():
        build(keyed).write.parquet(f"{path}/{name}")
    return {name: rows.sparkSession.read.parquet(f"{path}/{name}") for name in tables}


def with_children(parent: DataFrame, id_name: str, children: dict[str, DataFrame]) -> DataFrame:
    """Each parent with an array of its rows in every child table, in the order of their columns, empty if it has none."""
    for name, child in children.items():
        fields = F.struct(*[c for c in child.columns if c != id_name])
        lists = child.groupBy(id_name).agg(F.array_sort(F.collect_list(fields)).alias(name))
        parent = parent.join(lists, id_name, "left").withColumn(name, F.coalesce(name, F.array().cast(lists.schema[name].dataType)))
    return parent
