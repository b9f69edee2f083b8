"""A Parquet table that is replaced atomically, one committed version at a time.

Spark cannot overwrite a folder it is reading from, and a job can die between
writing two related outputs. A stored table therefore writes each new state
to a fresh version folder – possibly several named parts, such as a result
and the log of what it contains – and only then writes a small commit marker.
Readers take the highest committed version; a version without its marker is
an interrupted write and is ignored, and the next attempt writes a version
number above it, so state and log always move together and no folder is
ever written twice.

A job that commits again and again frees the versions it has replaced: the object
that wrote them deletes all but its last few. Versions of other runs stay.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"
# Versions that a writer leaves for readers who are still at an earlier one.
KEPT_VERSIONS = 3
VERSION = re.compile(r"^v(\d{8})$")


class StoredTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jpath = jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._own: list[int] = []

    def _versions(self, committed: bool = True) -> list[int]:
        if not self._fs.exists(self._jpath):
            return []
        found = []
        for status in self._fs.listStatus(self._jpath):
            m = VERSION.match(status.getPath().getName())
            if m and (not committed or self._fs.exists(self._Path(status.getPath(), MARKER))):
                found.append(int(m.group(1)))
        return sorted(found)

    def version(self) -> int | None:
        """The latest committed version, or None before the first commit."""
        v = self._versions()
        return v[-1] if v else None

    def _dir(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"

    def read(self, part: str = "data") -> DataFrame:
        v = self.version()
        if v is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self.spark.read.parquet(f"{self._dir(v)}/{part}")

    def commit(self, parts: dict[str, DataFrame]) -> int:
        """Write every part into the next version, then mark it committed."""
        existing = self._versions(committed=False)
        v = (existing[-1] if existing else 0) + 1
        target = self._dir(v)
        for name, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{target}/{name}")
        out = self._fs.create(self._Path(target + "/" + MARKER), True)
        out.close()
        self._own.append(v)
        while len(self._own) > KEPT_VERSIONS:
            self._fs.delete(self._Path(self._dir(self._own.pop(0))), True)
        return v


class BatchLog:
    """Outputs of numbered batches, each committed once.

    ``commit(batch_id, parts)`` writes the parts of a batch to a fresh folder
    and then records the batch as committed; a batch already committed is
    skipped, so a streaming batch delivered again after a failure is not
    written twice. ``read(part)`` unions a part over all committed batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._commits = self._Path(self.path + "/_commits")
        self._fs = self._commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _committed(self) -> dict[int, str]:
        if not self._fs.exists(self._commits):
            return {}
        out = {}
        for status in self._fs.listStatus(self._commits):
            name = status.getPath().getName()
            if name.isdigit():
                stream = self._fs.open(status.getPath())
                try:
                    folder = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                finally:
                    stream.close()
                out[int(name)] = folder.strip()
        return out

    def is_committed(self, batch_id: int) -> bool:
        return self._fs.exists(self._Path(self._commits, f"{batch_id:010d}"))

    def commit(self, batch_id: int, parts: dict[str, DataFrame]) -> bool:
        if self.is_committed(batch_id):
            return False
        import uuid

        folder = f"b{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        for name, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{self.path}/{folder}/{name}")
        out = self._fs.create(self._Path(self._commits, f"{batch_id:010d}"), False)
        out.write(bytearray(folder.encode()))
        out.close()
        return True

    def read(self, part: str, schema) -> DataFrame:
        folders = [f"{self.path}/{f}/{part}" for _, f in sorted(self._committed().items())]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read_batch(self, batch_id: int, part: str, schema) -> DataFrame:
        """One committed batch's rows of a part."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/{self._committed()[batch_id]}/{part}")
