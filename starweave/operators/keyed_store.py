"""A table that is kept current by merging batches into it.

Rows are stored in buckets by a hash of their key, or of part of it.  A merge reads and
rewrites only the buckets that the batch has keys for; the files of all others stay in use as they
are.  Each merge ends by publishing a small list of the folders that hold the buckets,
so readers see either all of a merge or nothing, and a merge that fails halfway
leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starweave.operators.loads import _fs, current_version, next_version, publish_version

#: Tasks that write a bucket side by side, at most.
WRITERS = 4
_LIST = "bucket int, folder string, batch_id bigint"


class KeyedStore:
    """A table below ``folder``, bucketed by ``keys``; these and ``buckets`` must stay the same over its life.

    ``merge`` takes a function that combines the stored rows of the touched buckets
    with the batch, such as an upsert.  With a ``batch_id``, which must rise from batch
    to batch, a batch that was merged before is passed over.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str], buckets: int = 32):
        self.spark, self.folder, self.schema, self.keys, self.buckets = spark, folder, schema, list(keys), buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _listed(self) -> list:
        path = current_version(self.spark, f"{self.folder}/list")
        return self.spark.read.schema(_LIST).parquet(path).collect() if path else []

    def bucket_folders(self) -> dict[int, str]:
        """The folder that holds each bucket that isn't empty."""
        return {row["bucket"]: row["folder"] for row in self._listed() if row["folder"]}

    def _rows_in(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        return self._rows_in(list(self.bucket_folders().values()))

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
              batch_id: int | None = None) -> bool:
        """Merge ``batch`` and tell whether anything was written."""
        listed = self._listed()
        last = max((row["batch_id"] for row in listed if row["batch_id"] is not None), default=None)
        if batch_id is not None and last is not None and batch_id <= last:
            return False
        folders = {row["bucket"]: row["folder"] for row in listed}
        touched = [row[0] for row in batch.select(self._bucket()).distinct().collect()]
        if not touched:
            return False
        stored = self._rows_in([folders[b] for b in touched if folders.get(b)])
        merged = combine(stored, batch).select(*self.schema.names).withColumn("_bucket", self._bucket())
        path = next_version(self.spark, f"{self.folder}/data")
        part = F.pmod(F.xxhash64(*self.schema.names), F.lit(WRITERS))
        merged.repartition(F.col("_bucket"), part).write.partitionBy("_bucket").parquet(path)
        written = _subfolders(self.spark, path, "_bucket=")
        folders |= {bucket: written.get(bucket) for bucket in touched}
        batch_id = last if batch_id is None else batch_id
        rows = [(bucket, folder, batch_id) for bucket, folder in folders.items()]
        publish_version(self.spark.createDataFrame(rows, _LIST).coalesce(1), f"{self.folder}/list")
        return True


def _subfolders(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    fs, root = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    return {int(name.removeprefix(prefix)): f"{path}/{name}" for name in names if name.startswith(prefix)}


def in_batches(rows: DataFrame, number: Column, folder: str) -> Iterator[tuple[int, DataFrame]]:
    """Split ``rows`` by a whole number, in one write, and give each number's rows in rising order."""
    spark = rows.sparkSession
    rows.withColumn("_batch", number.cast("bigint")).write.partitionBy("_batch").parquet(folder)
    for batch_id, path in sorted(_subfolders(spark, folder, "_batch=").items()):
        yield batch_id, spark.read.schema(rows.schema).parquet(path)
