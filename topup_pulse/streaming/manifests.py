"""Small JSON records written at once, through the file system that the session's paths belong to."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class Manifests:
    """Numbered JSON files in one folder; a file is there as a whole or not at all."""

    def __init__(self, spark: SparkSession, folder: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._folder = self._hadoop.fs.Path(folder)
        self._files = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._hadoop.fs.Path(self._folder, name)

    def write(self, number: int, record: dict) -> None:
        """Write record ``number`` under another name and move it into place; the first one written stays."""
        unfinished, finished = self._path(f"_{number}.json"), self._path(f"{number}.json")
        out = self._files.create(unfinished, True)
        try:
            out.write(bytearray(json.dumps(record).encode()))
        finally:
            out.close()
        if not self._files.rename(unfinished, finished) and not self._files.exists(finished):
            raise OSError(f"cannot write {finished.toString()}")

    def numbers(self) -> list[int]:
        """The numbers of all finished records, in order."""
        if not self._files.exists(self._folder):
            return []
        names = [entry.getPath().getName() for entry in self._files.listStatus(self._folder)]
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[0] != "_")

    def read(self, number: int) -> dict:
        source = self._files.open(self._path(f"{number}.json"))
        try:
            return json.loads(bytes(self._hadoop.io.IOUtils.readFullyToByteArray(source)))
        finally:
            source.close()
