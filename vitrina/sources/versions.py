"""A stored table that changes in one step, part by part.

The rows of each part (a month, for example) lie in a folder of their own that is never
written again.  A version is a small file that names the folder of every part, and the
newest one is what readers see.  A change writes new folders for the parts it touches and
then puts the next version beside the last one, by renaming a finished file.  So readers
see the old table or the new one, and a change that stops midway has changed nothing.

One writer at a time.  Old folders stay, as jobs may still read them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """The table in ``folder``, which every executor must reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(conf)

    def _newest(self) -> int:
        """Number of the newest version; 0 when there is none."""
        found = self._files.globStatus(self._path(f"{self.folder}/versions/*.json")) or []
        return max((int(file.getPath().getName().removesuffix(".json")) for file in found), default=0)

    def version(self) -> dict:
        """The newest version: ``parts`` (part to folder), and what its writer noted."""
        newest = self._newest()
        if not newest:
            return {"parts": {}}
        return json.loads(self.spark.read.text(f"{self.folder}/versions/{newest:010d}.json", wholetext=True).first()[0])

    def read(self) -> DataFrame:
        """The rows of the newest version."""
        parts = self.version()["parts"]
        if not parts:
            raise ValueError(f"{self.folder} has no version yet")
        return self.spark.read.parquet(*sorted(parts.values()))

    def write_parts(self, rows: DataFrame, part: str, order: str, dealt: bool = False) -> str:
        """Write rows to a new folder with one folder for each value of the column ``part``, sorted by ``order``.

        Returns the new folder.  Large parts go to several tasks, small ones share a task; rows that
        are ``dealt`` over the tasks like this already are not shuffled again.
        """
        path = f"{self.folder}/data/{uuid.uuid4().hex}"
        rows = rows.withColumn("_part", F.col(part))
        if not dealt:
            rows = rows.hint("rebalance", F.col("_part"))
        rows.sortWithinPartitions("_part", order).write.partitionBy("_part").parquet(path)
        return path

    def replace(self, parts: dict[str, str], **notes) -> None:
        """Put these parts in place of those of the same names, in one step; other parts stay as they are."""
        newest = self._newest()
        content = json.dumps({"parts": {**self.version()["parts"], **parts}, **notes})
        draft = self._path(f"{self.folder}/drafts/{uuid.uuid4().hex}.json")
        out = self._files.create(draft)
        out.write(bytearray(content.encode()))
        out.close()
        self._files.mkdirs(self._path(f"{self.folder}/versions"))
        target = self._path(f"{self.folder}/versions/{newest + 1:010d}.json")
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"another writer changed {self.folder}")
