"""Multi-member gzip files that tasks write once and then read by byte range.

A task may run more than once, so writes have two phases. Each attempt writes to a hidden staging
folder and returns its file names, and Spark commits the rows of one attempt per task. Then
:func:`commit_files` moves the files listed in those rows to the output folder.

Tasks access the folder through ``pyarrow.fs``, so it may be on a shared mount, HDFS, S3 or GCS.
"""

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ginigrid.limits import shuffle_partitions
from ginigrid.llm.row_streams import map_rows
from ginigrid.storage import get_hidden_sibling_path

_GZIP_FORMAT = 31
_COMPRESSION_LEVEL = 4


def commit_files(names: DataFrame, folder: str) -> None:
    """Move the files staged by :class:`MemberWriter` into ``folder``.

    ``names`` is a single column of file names from a stored table, and may contain duplicates. Files
    from other task attempts remain in the staging folder and are never read.
    """
    spark = names.sparkSession
    # Object stores implement a move as a copy, so parallelise it across all cores.
    n_partitions = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    map_rows(
        names.distinct().repartition(n_partitions),
        partial(_publish, folder),
        "name string",
    ).count()


def _publish(folder: str, names: Iterator[tuple[str]]) -> Iterator[tuple[str]]:
    fs, folder = _resolve_filesystem(folder)
    for (name,) in names:
        fs.create_dir(folder)
        try:
            fs.move(f"{_attempts_folder(folder)}/{name}", f"{folder}/{name}")
        except OSError:
            # An earlier attempt of this task may have already moved the file.
            if fs.get_file_info(f"{folder}/{name}").type != FileType.File:
                raise
        yield (name,)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe="/:@"))


def _attempts_folder(folder: str) -> str:
    return get_hidden_sibling_path(folder, "attempts")


class MemberWriter:
    """Writes one task's gzip members, rolling over to a new file at ``max_file_bytes``.

    File names are unique per task attempt. Files appear in ``folder`` only after :func:`commit_files`.
    """

    def __init__(
        self,
        folder: str,
        suffix: str,
        max_file_bytes: float = float("inf"),
        header_fn: Callable[[str], bytes] | None = None,
    ) -> None:
        """``header_fn`` takes a file name and returns the content of that file's first member."""
        self._files, self._folder = _resolve_filesystem(_attempts_folder(folder))
        self._suffix = suffix
        self._max_file_bytes = max_file_bytes
        self._header_of = header_fn
        self._stream = None
        self._name = ""
        self._n_files = 0

    def append(self, content: bytes) -> tuple[str, int, int]:
        """Append a gzip member and return its file name, byte offset and compressed length."""
        if self._stream is None or self._stream.tell() >= self._max_file_bytes:
            self._next_file()
        offset = self._stream.tell()
        return self._name, offset, self._write(content)

    def __enter__(self) -> "MemberWriter":
        return self

    def __exit__(self, *_: object) -> None:
        self._close()

    def _write(self, content: bytes) -> int:
        compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_FORMAT)
        return self._stream.write(compressor.compress(content) + compressor.flush())

    def _next_file(self) -> None:
        self._close()
        task_context = TaskContext.get()
        stem = f"{task_context.partitionId():06d}-{self._n_files:03d}-{task_context.taskAttemptId()}"
        self._name, self._n_files = stem + self._suffix, self._n_files + 1
        self._files.create_dir(self._folder)
        path = f"{self._folder}/{self._name}"
        self._stream = self._files.open_output_stream(path, compression=None)
        if self._header_of:
            self._write(self._header_of(self._name))

    def _close(self) -> None:
        if self._stream is not None:
            self._stream.close()


class MemberReader:
    """Reads gzip members by byte range, keeping the most recently used file open."""

    def __init__(self, folder: str) -> None:
        self._files, self._folder = _resolve_filesystem(folder)
        self._file, self._name = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Return the decompressed content of one member, verifying its checksum."""
        if name != self._name:
            self._close()
            self._file, self._name = (
                self._files.open_input_file(f"{self._folder}/{name}"),
                name,
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_FORMAT)

    def __enter__(self) -> "MemberReader":
        return self

    def __exit__(self, *_: object) -> None:
        self._close()

    def _close(self) -> None:
        if self._file is not None:
            self._file.close()
