"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from flowtally.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation of earlier steps, and
    later reads take only the columns that they need.
    """
    path = work_dir(df.sparkSession, purpose) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with only one row of each ``doc_id`` and ``text``.

    Ids are unique as a rule, so whole rows are only shuffled if some aren't.
    """
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    again = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(again)


def keeping_columns(stage: Callable[[DataFrame], DataFrame], docs: DataFrame, *used: str) -> DataFrame:
    """Apply a stage that reads the columns ``used``, so that it can't touch any other column of ``docs``."""
    aside = docs.toDF(*(name if name in used else f"_own_{i}" for i, name in enumerate(docs.columns)))
    return stage(aside).select(*aside.columns).toDF(*docs.columns)
