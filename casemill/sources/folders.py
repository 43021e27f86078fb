"""Utilities for folders and small files on any file system that Spark supports."""

import uuid
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

_HIDDEN_PREFIXES = ("_", ".")


def mounted_path(location: str) -> str | None:
    """Return the location as a local path, or None if it is on a remote file system such as HDFS or an object store."""
    parts = urlsplit(location)
    return {"": location, "file": parts.path}.get(parts.scheme)


class Folder:
    """A folder accessed through the Hadoop FileSystem API, so it shares the session's file systems and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._streams = spark._jvm.org.apache.commons.io.IOUtils
        self.file_system = self.path().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path(self, *parts: str) -> JavaObject:
        """Return the Hadoop path of the folder or of an entry under it."""
        return self._new_path("/".join((self.location, *parts)))

    def address(self) -> str:
        """Return the folder's fully qualified URI, including the file system scheme."""
        return self.file_system.makeQualified(self.path()).toString()

    def exists(self, *parts: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self.file_system.exists(self.path(*parts))

    def children(self, *parts: str) -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it doesn't exist."""
        if not self.exists(*parts):
            return []
        names = (
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path(*parts))
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def read_text(self, *parts: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self.file_system.open(self.path(*parts))
        try:
            return self._streams.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, text: str, *parts: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self.path(*parts[:-1], f"_{uuid.uuid4().hex}")
        target_path = self.path(*parts)
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.file_system.exists(target_path) or not self.file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())


def list_empty_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """Return the URI and modification time, in milliseconds, of each empty file matching a glob pattern.

    Empty files are those that Spark lists but doesn't scan, so non-empty files need no extra file system calls.
    """
    files = spark.read.format("binaryFile").load(pattern)
    jvm = spark._jvm
    input_uris = jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles()).toSeq()
    listed_jdf = spark._jsparkSession.createDataset(
        input_uris, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    normalized_uri = regexp_replace("value", "^([^:]+):///", "$1:/")
    scanned_uris = files.selectExpr("_metadata.file_path AS value").select(
        normalized_uri
    )
    empty_files = []
    for (uri,) in (
        DataFrame(listed_jdf, spark)
        .select(normalized_uri)
        .subtract(scanned_uris)
        .collect()
    ):
        file = Folder(spark, unquote(uri))
        empty_files.append(
            (uri, file.file_system.getFileStatus(file.path()).getModificationTime())
        )
    return empty_files
