"""Folding versions of the merchant report, and files laid out for lookups.  All rows are made up."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from flowtally.session import work_dir
from flowtally.sinks.layout import write_for_lookups
from flowtally.streaming.reports import ReportMismatch, compact_versions

REPORT = "merchant_name string, swipe_date date, txn_count long, credit_count long, debit_count long, amount_usd double, amount_vnd double"
DAY, OTHER = date(2024, 3, 1), date(2024, 3, 2)
VERSIONS = [("a", DAY, 1, 1, 0, 1.0, 2.0, 1), (None, DAY, 1, 1, 0, 5.0, 5.0, 1), ("a", DAY, 3, 2, 1, 7.0, 9.0, 10),
            ("a", OTHER, 1, 0, 1, -1.0, -2.0, 10), ("a", DAY, 2, 1, 1, 6.0, 8.0, 9)]
LATEST = [("a", DAY, 3, 2, 1, 7.0, 9.0), (None, DAY, 1, 1, 0, 5.0, 5.0), ("a", OTHER, 1, 0, 1, -1.0, -2.0)]


def test_versions_fold_into_the_latest_rows(spark):
    versions, expected = spark.createDataFrame(VERSIONS, REPORT + ", version int"), spark.createDataFrame(LATEST, REPORT)
    found = compact_versions(versions, expected, work_dir(spark, "fold") + "/snapshot").collect()
    assert {(r.merchant_name, r.swipe_date): (r.txn_count, r.versions, r.last_version) for r in found} == {
        ("a", DAY): (3, 3, 10), (None, DAY): (1, 1, 1), ("a", OTHER): (1, 1, 10)}


@pytest.mark.parametrize("damage", [lambda v: v[:3] + v[4:], lambda v: [v[0], v[1], v[2][:2] + (4,) + v[2][3:], *v[3:]],
                                    lambda v: v + [("new", DAY, 1, 1, 0, 1.0, 1.0, 3)]], ids=["lost", "changed", "added"])
def test_a_damaged_version_is_refused(spark, damage):
    versions, expected = spark.createDataFrame(damage(VERSIONS), REPORT + ", version int"), spark.createDataFrame(LATEST, REPORT)
    with pytest.raises(ReportMismatch, match="differs"):
        compact_versions(versions, expected, work_dir(spark, "fold") + "/snapshot")


def test_lookups_by_either_column_read_few_files(spark):
    # A third of the rows have one merchant; some have no merchant or date.
    rows = spark.range(20_000).select(
        "id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None)
        .otherwise(F.concat(F.lit("m"), (F.hash("id") % 500).cast("string"))).alias("merchant"),
        F.when(F.col("id") % 70 != 1, F.date_add(F.lit(DAY), (F.xxhash64("id") % 300).cast("int")).cast("string")).alias("day"),
        F.when(F.col("id") % 2 == 0, "").alias("note"))
    path = work_dir(spark, "layout-test") + "/rows"
    write_for_lookups(rows, path, ["merchant", "day"], files=16)
    stored = spark.read.parquet(path)
    assert stored.exceptAll(rows).count() == 0 and rows.exceptAll(stored).count() == 0
    files = stored.select("merchant", "day", F.col("_metadata.file_name").alias("file"))
    sizes = [r["count"] for r in files.groupBy("file").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 3 * 20_000 / 16
    for column in ("merchant", "day"):
        ranges = files.groupBy("file").agg(F.min(column).alias("low"), F.max(column).alias("high"))
        values = files.select(column).dropna().distinct()
        reads = values.join(ranges, F.col(column).between(F.col("low"), F.col("high"))).count() / values.count()
        assert reads < 7, column


def test_small_and_empty_tables_can_be_laid_out(spark):
    for n in (0, 1, 3):
        path = work_dir(spark, "layout-test") + "/rows"
        write_for_lookups(spark.range(n).withColumn("x", F.lit(None).cast("string")), path, ["x", "id"])
        assert spark.read.parquet(path).count() == n
