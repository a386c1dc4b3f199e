"""A keyed table kept current by upserts from streaming micro-batches.

Update-mode aggregations emit, per micro-batch, the new values of the keys that changed.
Each batch is written to its own ``versions/batch_id=<n>`` folder (overwritten if the batch
is retried, so a retry is idempotent); the current content of the table is the newest
version of every key.

``compact`` folds everything up to the newest batch into ``snapshots/upto=<n>``.  Readers
start from the newest snapshot and apply only the versions written after it, so reading
cost stays bounded by the table size plus recent changes however long the stream runs.
Older folders are left in place for the owner of the table to expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "batch_id"


def _child_ids(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the ``<prefix>=<n>`` folders under ``path`` that hold a commit marker."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def fold_versions(versions: DataFrame, keys: list[str], version: str = VERSION) -> DataFrame:
    """The newest version of every key, in how many versions the key occurs, and the newest one's number.

    The last two columns are ``versions`` and ``last_version``.  Null is a key of its own, and the
    order in which versions are read doesn't matter.
    """
    values = [c for c in versions.columns if c not in keys and c != version]
    folded = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(version)).alias("_v"),
                                         F.count(F.lit(1)).alias("versions"), F.max(version).alias("last_version"))
    return folded.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], "versions", "last_version")


class UpsertTable:
    def __init__(self, path: str, keys: list[str], compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    @property
    def versions_path(self) -> str:
        return f"{self.path}/versions"

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}/snapshots"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: store the changed rows of one micro-batch."""
        batch.write.mode("overwrite").parquet(f"{self.versions_path}/{VERSION}={int(batch_id)}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return fold_versions(rows, self.keys).drop("versions", "last_version")

    def read(self, spark: SparkSession, schema: T.StructType | None = None, below: int | None = None) -> DataFrame:
        """Newest version of every key, starting from the newest snapshot (below number ``below``)."""
        snaps = [n for n in _child_ids(spark, self.snapshots_path, "upto") if below is None or n < below]
        batches = _child_ids(spark, self.versions_path, VERSION)
        base_id = snaps[-1] if snaps else -1
        newer = [b for b in batches if b > base_id]
        parts = []
        if snaps:
            parts.append(spark.read.parquet(f"{self.snapshots_path}/upto={base_id}")
                         .withColumn(VERSION, F.lit(base_id)))
        if newer:
            parts.append(spark.read.option("basePath", self.versions_path)
                         .parquet(*[f"{self.versions_path}/{VERSION}={b}" for b in newer]))
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"no committed batches in {self.path}")
            return spark.createDataFrame([], schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return self._latest(rows)

    def version(self, spark: SparkSession, below: int) -> DataFrame | None:
        """What the newest micro-batch below number ``below`` stored."""
        earlier = [b for b in _child_ids(spark, self.versions_path, VERSION) if b < below]
        return spark.read.parquet(f"{self.versions_path}/{VERSION}={earlier[-1]}") if earlier else None

    def compact(self, spark: SparkSession, extra: DataFrame | None = None) -> int | None:
        """Write the current content as a snapshot of everything up to the newest batch.

        It starts from an earlier snapshot, so that a repeated call never reads what it replaces.
        The rows of ``extra`` count as older than all others.
        """
        batches = _child_ids(spark, self.versions_path, VERSION)
        if not batches and extra is None:
            return None
        upto = batches[-1] if batches else -1
        current = self.read(spark, below=upto) if batches else extra
        if batches and extra is not None:
            current = self._latest(current.withColumn(VERSION, F.lit(0)).unionByName(extra.withColumn(VERSION, F.lit(-1))))
        current.write.mode("overwrite").parquet(f"{self.snapshots_path}/upto={upto}")
        return upto


class TotalsTable(UpsertTable):
    """A keyed table whose micro-batches hold what to add to each key, not its new value.

    A stream that only counts needs no state this way, so nothing comes too late to be counted.
    """

    def _latest(self, rows: DataFrame) -> DataFrame:
        kinds = dict(rows.dtypes)
        values = [c for c in rows.columns if c not in self.keys and c != VERSION]
        return rows.groupBy(*self.keys).agg(*(F.sum(c).cast(kinds[c]).alias(c) for c in values))
