"""Keeping people in published tables from being singled out.

People who agree in all columns by which others could know them form a cell. Cells of fewer
than ``least`` people are made coarser, or withheld. Missing values, null or NaN, are values
of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands for a value that was made coarser.
ANY = "*"


def _with_size(people: DataFrame, cell: list[str]) -> DataFrame:
    """Add ``_size``, the number of people in each row's cell.

    Counts are taken in the tasks first and joined back, so a large cell is never brought
    together in one task.
    """
    sizes = people.groupBy(*[F.col(name).alias(f"_{name}") for name in cell]).agg(F.count("*").alias("_size"))
    same = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in cell])
    return people.join(sizes, same).drop(*[f"_{name}" for name in cell])


def coarsened(people: DataFrame, cell: list[str], column: str, least: int = 11) -> DataFrame:
    """Replace ``column`` by ``*`` for people in small cells."""
    kept = F.when(F.col("_size") < least, ANY).otherwise(F.col(column))
    return _with_size(people, cell).withColumn(column, kept).select(*people.columns)


def in_large_cells(people: DataFrame, cell: list[str], least: int = 11) -> DataFrame:
    """Leave out people in small cells."""
    return _with_size(people, cell).where(F.col("_size") >= least).select(*people.columns)
