"""Utilities for directory listings and small marker files on any file system Spark is configured to use.

This is the only module that calls the Hadoop API, so local paths, HDFS and object stores behave consistently.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession


class Folder:
    """Hadoop FileSystem wrapper for a directory that may not exist yet. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = "") -> bool:
        """Check whether the directory, or the named entry in it, exists."""
        return self._file_system.exists(self._path(name))

    def create(self) -> bool:
        """Create the directory if it does not exist, and return whether it was created."""
        return not self.exists() and self._file_system.mkdirs(self._path())

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted names directly under the directory or named subdirectory, or ``[]`` if it is missing."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path(name))
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.location}/{new_name} already exists")
        if not self._file_system.rename(self._path(name), self._path(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.location}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _path(self, name: str = ""):
        return self._hadoop_path(f"{self.location}/{name}")


def require_input(
    spark: SparkSession, location: str, description: str = "Input"
) -> None:
    """Raise `FileNotFoundError` if a required input is missing, so the job fails before making any changes."""
    if not Folder(spark, location).exists():
        raise FileNotFoundError(f"{description} not found: {location}")


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_files(reader: DataFrameReader, source: str | Sequence[str]) -> DataFrame:
    """Load a directory or list of files without glob expansion, raising `FileNotFoundError` for a missing path."""
    try:
        df = reader.load(
            [
                literal_path(path)
                for path in ([source] if isinstance(source, str) else source)
            ]
        )
        # Spark Connect resolves paths lazily, so access the columns to force analysis.
        _ = df.columns
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"Input not found: {error.getMessageParameters()['path']}"
            ) from None
        raise
    return df


def file_listing(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of non-empty files in ``source``, without opening them."""
    return read_files(
        spark.read.format("binaryFile").option("recursiveFileLookup", "true"), source
    )
