"""Stored outputs: versioned snapshots and job output folders.

Spark cannot update a Parquet table in place or overwrite a table it is
reading.  A ``VersionedTable`` therefore writes each new state to its own
version folder; a version counts once Spark has committed it (its
``_SUCCESS`` marker exists), so a job stopped mid-write leaves the previous
version current and a rerun writes to a folder of its own.  Nothing that an
earlier run stored is ever replaced or removed.  This assumes one writer at a
time.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A second attempt at a version has a suffix.
_VERSION = re.compile(r"^v(\d{9})(-[0-9a-f]+)?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def output_root(spark: SparkSession, job: str, source: str) -> str:
    """Folder for a job's stored output when the caller names none.

    Uses ``spark.marketlens.output.dir`` when set, else the configured
    ``spark.checkpoint.dir``, else ``spark.sql.warehouse.dir``, so that the
    next session with the same settings finds it.  (The context's own
    checkpoint folder is a new one in each session.)  There is one subfolder
    per job and input folder, so outputs of different inputs never mix.
    """
    base = (
        spark.conf.get("spark.marketlens.output.dir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/marketlens/{job}/{tag}"


def _attempts(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Version number and folder of every attempt at a version, newest first."""
    fs, root, _ = _fs(spark, path)
    if not fs.exists(root):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    found = [(int(m.group(1)), f"{path}/{name}") for name in names if (m := _VERSION.match(name))]
    return sorted(found, reverse=True)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


class VersionedTable:
    """A Parquet table kept as numbered, committed snapshots."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _committed(self) -> Iterator[tuple[int, str]]:
        attempts = _attempts(self.spark, self.path)
        return ((n, folder) for n, folder in attempts if _exists(self.spark, f"{folder}/_SUCCESS"))

    def versions(self) -> list[int]:
        return sorted(n for n, _ in self._committed())

    def _read(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def latest(self) -> DataFrame | None:
        """The newest committed snapshot, or None when there is none."""
        newest = next(self._committed(), None)
        return self._read(newest[1]) if newest else None

    def latest_or_empty(self) -> DataFrame:
        df = self.latest()
        return df if df is not None else self.spark.createDataFrame([], self.schema)

    def all_versions(self) -> DataFrame:
        """The rows of all committed versions, for tables whose versions each hold new rows."""
        folders = [folder for _, folder in self._committed()]
        return self._read(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df`` as the next version and return it read back."""
        newest = next(self._committed(), (0, ""))
        return self._read(self.write_version(df, newest[0] + 1))

    def write_version(self, df: DataFrame, version: int) -> str | None:
        """Store ``df`` as a given version and return its folder.

        A version that is already committed stays as it is, so a repeated
        write has no effect and returns None.
        """
        tried = [folder for n, folder in _attempts(self.spark, self.path) if n == version]
        if any(_exists(self.spark, f"{folder}/_SUCCESS") for folder in tried):
            return None
        folder = f"{self.path}/v{version:09d}" + (f"-{uuid.uuid4().hex}" if tried else "")
        df.select(*self.schema.fieldNames()).write.parquet(folder)
        return folder


class VersionedFolder:
    """Numbered folders that each hold several tables, committed together.

    A version counts once its ``_COMMITTED`` marker exists, which is written
    after every table in it has been written; a stopped writer leaves the
    previous version current.  Tables are stored as ``<name>.parquet``, so a
    committed version can be read like any table folder.
    """

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _committed(self) -> Iterator[tuple[int, str]]:
        attempts = _attempts(self.spark, self.path)
        return ((n, folder) for n, folder in attempts if _exists(self.spark, f"{folder}/{self.MARKER}"))

    def versions(self) -> list[int]:
        return sorted(n for n, _ in self._committed())

    def latest(self) -> str | None:
        """The newest committed version's folder, or None."""
        return next((folder for _, folder in self._committed()), None)

    def begin(self) -> str:
        """A fresh folder for the next version (not yet committed)."""
        newest = next(iter(_attempts(self.spark, self.path)), (0, ""))
        return f"{self.path}/v{newest[0] + 1:09d}"

    def commit(self, folder: str) -> None:
        fs, marker, _ = _fs(self.spark, f"{folder}/{self.MARKER}")
        fs.create(marker, False).close()
