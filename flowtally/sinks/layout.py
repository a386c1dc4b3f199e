"""Storing a table so that lookups by any of several columns read only some of its files.

Parquet keeps the smallest and largest value of each column of a file, and Spark skips files that
can't hold the value looked for.  Sorting by one column helps lookups by that column alone.  Here
rows are stored along a curve that fills the space of all given columns: it sweeps through the
last column within a slice of the first ones, then back through the next slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 100_000  # rows that set the bounds of the slices; they decide the files, not the rows


def slice_bounds(rows: DataFrame, slices: dict[str, int], sample_rows: int = SAMPLE_ROWS) -> dict[str, list]:
    """For each column the ascending values that cut the rows into about equal ``slices``.

    About ``sample_rows`` rows are drawn from the whole table.  Equal values stay together, so a
    value with many rows leaves fewer slices.
    """
    share = min(1.0, sample_rows / max(1, rows.count()))
    drawn = rows.select(*slices).sample(share, seed=1).agg(*(F.sort_array(F.collect_list(c)).alias(c) for c in slices))

    def cuts(c: str, n: int) -> Column:
        def at(i: Column) -> Column:
            return F.get(c, F.floor(i * F.size(c) / n).cast("int"))
        return F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(n - 1)), at)) if n > 1 else F.array()

    found = drawn.select(*(cuts(c, n).alias(c) for c, n in slices.items())).first()
    return {c: [value for value in found[c] if value is not None] for c in slices}


def slice_number(value: Column | str, bounds: list) -> Column:
    """How many bounds lie below the value; 0 for null."""
    column = F.col(value) if isinstance(value, str) else value
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < column)) if bounds else F.lit(0)


def write_for_lookups(rows: DataFrame, path: str, columns: list[str], files: int = 16) -> None:
    """Store ``rows`` as Parquet in ``files`` files that each cover a small range of every one of ``columns``.

    With two columns, a lookup by either reads about the square root of ``files``.  All rows and
    columns are kept as they are; nulls count as smallest.  Rows that agree in ``columns`` may be
    spread over several files, so a very frequent value doesn't make a very large file.  A table with
    fewer rows than files gives fewer files.
    """
    wide = max(1, round(files ** (1 / len(columns))))
    fine = max(64, 4 * files // wide ** (len(columns) - 1))
    bounds = slice_bounds(rows, {c: wide for c in columns[:-1]} | {columns[-1]: fine})
    curve, turns = {}, F.lit(0)
    for i, column in enumerate(columns):
        number = slice_number(column, bounds[column])
        curve[f"_curve{i}"] = F.when(turns % 2 == 0, number).otherwise(-number)
        turns = turns + number
    placed = rows.withColumns(curve | {"_tie": F.xxhash64(*rows.columns)})
    (placed.repartitionByRange(files, *curve, "_tie").sortWithinPartitions(*curve, *columns)
     .drop(*curve, "_tie").write.parquet(path))
