"""What a stream remembers from batch to batch, in tables whose reading cost does not grow with its age."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_part"
FEW = 4


class StateTable:
    """A table that each micro-batch adds rows to, split into parts (by day, for example).

    A batch writes its rows to a folder of its own and, beside them, a list of the folders that hold each part. Readers
    open just these, so neither old folders nor other parts are listed or read. When a part is spread over
    ``most`` folders, the next batch that adds to it writes it whole, with ``merge`` dropping the rows that
    count no longer. Nothing is changed in place: a batch that runs again after a failure starts from the list of the
    batch before, overwrites its own folders and leaves the same state. Folders that are no longer listed
    can be deleted at any time while the stream is stopped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: T.StructType, part: Column, merge: Callable[[DataFrame], DataFrame],
        most: int = 8,
    ):
        self.spark, self.folder, self.schema, self.merge, self.most = spark, folder, schema, merge, most
        self.part = part.cast("string")  # which part a row belongs to; never NULL

    def _folders(self, batch_id: int) -> dict[str, list[str]]:
        """Part -> the folders that hold it once ``batch_id`` has been added."""
        if batch_id < 0:
            return {}
        rows = self.spark.read.schema("part string, folders array<string>").parquet(f"{self.folder}/parts/batch={batch_id}")
        return {row.part: row.folders for row in rows.collect()}

    def last_batch(self) -> int:
        """The last batch that has been added whole; -1 if none brought any rows yet."""
        batches = self.spark.read.schema("part string, batch long").parquet(f"{self.folder}/parts")
        last = batches.agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    def _open(self, folders: dict[str, list[str]], parts: Iterable[str]) -> DataFrame:
        wanted: dict[str, list[str]] = {}
        for part in parts:
            for folder in folders.get(part, []):
                wanted.setdefault(folder, []).append(part)
        few = [f"{self.folder}/{folder}/{PART}={part}" for folder, of in wanted.items() if len(of) <= FEW for part in of]
        rows = self.spark.read.schema(self.schema).parquet(*few) if few else self.spark.createDataFrame([], self.schema)
        for folder, of in wanted.items():
            if len(of) > FEW:  # one listing is quicker than many paths
                rows = rows.unionByName(self._whole(folder).where(F.col(PART).isin(of)).drop(PART))
        return rows

    def _whole(self, folder: str) -> DataFrame:
        return self.spark.read.schema(T.StructType([*self.schema, T.StructField(PART, T.StringType())])).parquet(f"{self.folder}/{folder}")

    def read(self, batch_id: int, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of ``parts`` (all by default) after ``batch_id``, those that ``merge`` would drop included."""
        folders = self._folders(batch_id)
        return self._open(folders, folders if parts is None else parts)

    def added(self, batch_id: int) -> DataFrame:
        """The rows that ``batch_id`` itself brought."""
        return self._whole(f"new/batch={batch_id}")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        rows.select(*self.schema.names, self.part.alias(PART)).write.mode("overwrite").partitionBy(PART).parquet(f"{self.folder}/new/batch={batch_id}")
        folders = self._folders(batch_id - 1)
        new = [row[0] for row in self.added(batch_id).select(PART).distinct().collect()]
        for part in new:
            folders[part] = [*folders.get(part, []), f"new/batch={batch_id}"]
        spread = [part for part in new if len(folders[part]) > self.most]
        if spread:
            merged = self.merge(self._open(folders, spread)).withColumn(PART, self.part)
            merged.write.mode("overwrite").partitionBy(PART).parquet(f"{self.folder}/merged/batch={batch_id}")
            folders.update({part: [f"merged/batch={batch_id}"] for part in spread})
        listed = self.spark.createDataFrame(list(folders.items()), "part string, folders array<string>")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/parts/batch={batch_id}")
