"""Hadoop file system utilities and ownership markers for tables managed by this library."""

import re
from typing import NamedTuple

from pyspark.sql import SparkSession

from ginigrid.errors import SetupError, TooManyRowsError


class GlobMatch(NamedTuple):
    """A file or directory matched by a glob. ``name`` is relative to the search root."""

    name: str
    is_file: bool
    length: int
    modified: int


def as_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


class StoragePath:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def has_files(self) -> bool:
        """Return whether this is a file, or a directory containing a file at any depth."""
        return (
            self.exists()
            and self._files.getContentSummary(self._path).getFileCount() > 0
        )

    def matches(self, pattern: str, limit: int) -> list[GlobMatch]:
        """List glob matches in this directory, sorted by name, including files Spark ignores."""
        base_dir = self.qualified()
        glob = getattr(self._jvm, "org.apache.hadoop.fs.Path")(
            f"{as_glob(base_dir)}/{pattern}"
        )
        statuses = self._files.globStatus(glob) or []
        if len(statuses) > limit:
            raise TooManyRowsError(
                f"expected at most {limit} matches of {pattern} in {base_dir}"
            )
        return sorted(
            GlobMatch(
                status.getPath().toString()[len(base_dir) + 1 :],
                status.isFile(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in statuses
        )

    def last_name(self) -> str | None:
        """Return the entry name that sorts last, or None if the directory is empty or missing."""
        glob = getattr(self._jvm, "org.apache.hadoop.fs.Path")(
            f"{as_glob(self.qualified())}/*"
        )
        statuses = self._files.globStatus(glob)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def move_to(self, destination: str) -> None:
        """Move this path to ``destination``, which must be a new path in an existing directory."""
        target = StoragePath(self._spark, destination)
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.qualified()} to {destination}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def signature(self) -> str:
        """Return a fingerprint that changes when a file is added, removed or rewritten.

        Directory modification times are ignored because object stores do not track them.
        """
        if not self.exists():
            return "absent"
        status = self._files.getFileStatus(self._path)
        if status.isFile():
            return f"{status.getLen()} bytes, modified {status.getModificationTime()}"
        files_df = self._spark.read.load(
            self.qualified(), "binaryFile", recursiveFileLookup=True
        )
        file_count, digest = files_df.selectExpr(
            "count(*)",
            "bit_xor(xxhash64(_metadata.file_name, length, modificationTime))",
        ).first()
        return f"{file_count} files, digest {digest}"

    def read_text(self) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self) -> str:
        """Read the first line of a text file of any size, decompressing it if needed."""
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        codec = codec_factory(self._files.getConf()).getCodec(self._path)
        raw_stream = self._files.open(self._path)
        stream = raw_stream if codec is None else codec.createInputStream(raw_stream)
        java_io = self._jvm.java.io
        reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small binary file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


def get_hidden_sibling_path(path: str, suffix: str) -> str:
    """Return the sibling ``.<name>.<suffix>``, which readers of the parent directory ignore."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent or '.'}/.{name}.{suffix}"


def mark_managed_folder(spark: SparkSession, path: str) -> None:
    """Mark a directory as managed by this library, allowing reruns to replace it.

    Fails if the directory has files but no marker, to avoid overwriting unrelated data.
    """
    marker = StoragePath(spark, get_hidden_sibling_path(path, "ginigrid"))
    if marker.exists():
        return
    if StoragePath(spark, path).has_files():
        raise SetupError(
            f"{path} holds files that ginigrid did not write; choose another folder"
        )
    marker.write_text("")
