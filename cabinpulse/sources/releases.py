"""Store results as releases: sets of Parquet tables that are committed atomically."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabinpulse.sources.scratch import new_scratch_path

_COMMIT_MARKER = "_COMMITTED"
_METADATA_FILE = "_ABOUT"


class Releases:
    """An output directory laid out as ``<number>-<attempt>/<table>/``; defaults to a scratch path.

    A release is visible once its commit marker exists, and the marker is written last. Nothing is
    overwritten, renamed or deleted, so a failed writer leaves earlier releases readable, even on
    object stores. Concurrent writers to the same directory are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "output")).rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def publish(
        self, tables: Mapping[str, DataFrame], number: int | None = None
    ) -> Releases:
        """Write tables as the next release, or as release ``number`` if not already committed."""
        if number is not None and self.has(number):
            return self
        release_path = self._new_release(number)

        def write(name: str) -> None:
            tables[name].write.parquet(f"{release_path}/{name}")
            self._schemas[name] = tables[name].schema

        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write), n)
                for n in tables
            ]
        for future in futures:
            future.result()
        self._create(f"{release_path}/{_COMMIT_MARKER}")
        return self

    def publish_split(
        self, df: DataFrame, schemas: Mapping[str, str], source: str
    ) -> Releases:
        """Write the next release in one pass, partitioning rows by their ``table`` column.

        ``schemas`` declares the columns of each table. ``source`` is a fingerprint of the input;
        the write is skipped if the latest release has the same fingerprint and schemas.
        """
        metadata = {"schemas": dict(schemas), "source": source}
        paths = self._committed().values()
        if paths and self._about(max(paths)) == metadata:
            return self
        release_path = self._new_release(None)
        df.write.partitionBy("table").parquet(release_path)
        for name in schemas:
            self._create(f"{release_path}/table={name}/_SUCCESS")
        self._create(f"{release_path}/{_METADATA_FILE}", json.dumps(metadata))
        self._create(f"{release_path}/{_COMMIT_MARKER}")
        return self

    def has(self, number: int | None = None) -> bool:
        """Return whether release ``number`` (or any release, if omitted) is committed."""
        return bool(self._committed(number))

    def latest(self) -> int | None:
        """Return the latest committed release number, or None if there is none."""
        return max(self._committed(), default=None)

    def read(self, name: str, number: int | None = None) -> DataFrame:
        """Read a table from release ``number``, defaulting to the latest."""
        return self._read(name, sorted(self._committed(number).values())[-1:])

    def read_all(self, name: str) -> DataFrame:
        """Read an append-only table across all committed releases."""
        return self._read(name, sorted(self._committed().values()))

    def _read(self, name: str, release_paths: list[str]) -> DataFrame:
        if not release_paths:
            raise FileNotFoundError(f"No committed release of {name} in {self.folder}")
        ddl = self._about(release_paths[-1]).get("schemas", {}).get(name)
        schema = ddl or self._schemas.get(name)
        table_dir = f"table={name}" if ddl else name
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(
            *[f"{escape_glob(path)}/{table_dir}" for path in release_paths]
        )

    def _new_release(self, number: int | None) -> str:
        if number is None:
            number = max(self._committed(), default=-1) + 1
        return f"{self.folder}/{number:08d}-{uuid.uuid4().hex[:8]}"

    def _create(self, location: str, text: str = "") -> None:
        fs, path = self._locate(location)
        with closing(fs.create(path, False)) as file:
            file.write(text.encode())

    def _about(self, release_path: str) -> dict:
        """Read the metadata written by ``publish_split``; return ``{}`` for other releases."""
        fs, path = self._locate(f"{release_path}/{_METADATA_FILE}")
        if not fs.exists(path):
            return {}
        with closing(fs.open(path)) as file:
            return json.loads(file.readAllBytes())

    def _committed(self, number: int | None = None) -> dict[int, str]:
        prefix = "[0-9]" * 8 if number is None else f"{number:08d}"
        fs, pattern = self._locate(
            f"{escape_glob(self.folder)}/{prefix}-*/{_COMMIT_MARKER}"
        )
        markers = [
            status.getPath().toString() for status in fs.globStatus(pattern) or ()
        ]
        release_paths = [
            marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers
        ]
        return {int(path.rpartition("/")[2][:8]): path for path in release_paths}

    def _locate(self, location: str):
        """Return the Hadoop FileSystem and Path for a location, using the session's credentials."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
