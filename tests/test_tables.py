"""Dealing rows over partitions, and comparing two tables.  All rows are made up."""

from decimal import Decimal

import pytest

from flowtally.operators.tables import compare_tables, partition_sizes


@pytest.mark.parametrize("rows,parts", [(0, 3), (2, 5), (10_000, 8), (999, 1)])
def test_rows_are_dealt_evenly(spark, rows, parts):
    sizes = {r.part: r["rows"] for r in partition_sizes(spark.range(0, rows, 1, 3), parts).collect()}
    assert sorted(sizes) == list(range(parts)) and sum(sizes.values()) == rows
    assert max(sizes.values()) - min(sizes.values()) <= 20


def test_rows_need_a_part(spark):
    with pytest.raises(ValueError):
        partition_sizes(spark.range(3), 0)


def test_faults_of_a_stored_table(spark):
    schema = "id long, b string, a decimal(10,2)"
    sent = spark.createDataFrame([(i, "x" if i else None, None) for i in range(6)], schema)
    stored = spark.createDataFrame([(0, "", None), (1, "x", None), (2, "x ", None), (2, "x", None), (3, "X", Decimal(1)), (4, "x", None), (9, None, None)], schema)
    found = {r.id: (r.fault, r.stored_rows, r.changed_columns) for r in compare_tables(sent, stored, "id").collect()}
    assert found == {0: ("changed", 1, ["b"]), 2: ("repeated", 2, []), 3: ("changed", 1, ["a", "b"]), 5: ("missing", 0, []), 9: ("unknown", 1, [])}
    assert compare_tables(sent, sent, "id").count() == 0
