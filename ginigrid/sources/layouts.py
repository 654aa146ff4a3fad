"""Inspect source CSV files before parsing and group those that share a layout.

A single parallel pass over the raw lines detects each file's header, any bytes that are invalid in
its charset, and whether a quoted field spans lines. Only files with multiline fields are then read
record by record: small files by a single task, and large files in parallel using
:mod:`~ginigrid.sources.quoted_lines`.
"""

import csv
from collections.abc import Mapping
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.limits import max_whole_file_bytes
from ginigrid.operators.reshape import BYTE_ORDER_MARK, normalise_column_names
from ginigrid.sources.charsets import UTF_8, Charset, charset_named
from ginigrid.sources.quoted_lines import ENDS_INSIDE_QUOTES

_INVALID_BYTES_MESSAGE = "has bytes that are not {}"


@dataclass(frozen=True)
class TextFormat:
    """Encoding and parsing options for a batch of source CSV files.

    ``charsets`` maps file name patterns to charsets. The first match applies, and unmatched files
    default to UTF-8. A file with invalid bytes is read entirely in ``fallback_charset``, if set.
    When ``quoted_line_breaks`` is false, every line is a record regardless of quoting. A file that
    cannot be read with these options fails the whole batch, unless ``set_aside`` is enabled to
    quarantine it.
    """

    charsets: Mapping[str, str] = field(default_factory=dict)
    quoted_line_breaks: bool = True
    set_aside: bool = False
    fallback_charset: str | None = None

    def __post_init__(self) -> None:
        for name in (*self.charsets.values(), self.fallback_charset or UTF_8):
            charset_named(name)

    def charset_of(self, file_name: str) -> Charset:
        """Return the charset configured for a file."""
        matches = (
            name
            for pattern, name in self.charsets.items()
            if fnmatchcase(file_name, pattern)
        )
        return charset_named(next(matches, UTF_8))


DEFAULT_TEXT_FORMAT = TextFormat()


@dataclass(frozen=True)
class Layout:
    """A group of files (sorted ``paths``) that can be read in one scan or share a ``problem``.

    ``record_end`` is the record delimiter, set only for multiline files. ``shared`` marks those
    that are read in parallel because they are too large for one task and splittable at line feeds.
    """

    paths: tuple[str, ...]
    charset: Charset
    header: str
    record_end: str | None
    problem: str | None
    shared: bool

    @property
    def names(self) -> list[str]:
        """The header's column names; see :func:`parse_header_names`."""
        return parse_header_names(self.header)

    @property
    def has_invalid_bytes(self) -> bool:
        """Whether ``problem`` is a decoding error that another charset might resolve."""
        return self.problem == _INVALID_BYTES_MESSAGE.format(self.charset.name)

    @property
    def options(self) -> dict[str, object]:
        """The Spark CSV reader options for these files."""
        multiline_options = (
            {"multiLine": True, "lineSep": self.record_end} if self.record_end else {}
        )
        return {"encoding": self.charset.encoding, "escape": '"', **multiline_options}


def parse_header_names(header: str) -> list[str]:
    """Parse a CSV header into trimmed, lowercase column names."""
    (names,) = csv.reader([header.removeprefix(BYTE_ORDER_MARK)], skipinitialspace=True)
    return normalise_column_names(names)


def detect_layouts(
    lines_df: DataFrame, charset: Charset, quoted_line_breaks: bool
) -> list[Layout]:
    """Detect file layouts from a text scan whose only line separator is the line feed."""
    line = F.col("value")
    flag = F.when(~charset.is_valid(line), "invalid")
    if quoted_line_breaks:
        flag = flag.when(line.contains('"') & line.rlike(ENDS_INSIDE_QUOTES), "open")
        flag = flag.when(line.contains("\r") & line.rlike(r"\r(?!\z)"), "return")
    line_order = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    is_large = F.col("_metadata.file_size") > max_whole_file_bytes(
        lines_df.sparkSession
    )
    flagged_df = lines_df.select(
        F.col("_metadata.file_path").alias("address"),
        line.cast("binary").alias("raw"),
        F.when(F.btrim(line, F.lit(" \t\r")) != "", line_order).alias("at"),
        flag.alias("trait"),
        (is_large & (F.col("_metadata.file_block_start") > 0)).alias("is_split"),
    )
    files_df = flagged_df.groupBy("address").agg(
        F.min_by("raw", "at").cast("string").alias("first"),
        F.collect_set("trait").alias("traits"),
        F.bool_or("is_split").alias("is_split"),
    )

    first_line = F.col("first")
    has_open_quote = F.array_contains("traits", "open")
    header = charset.decode(F.substring_index(first_line, "\r", 1))
    line_ending = F.when(first_line.rlike(r"\r(?!\z)"), "\r").when(
        first_line.endswith("\r"), "\r\n"
    )
    record_end = F.when(
        has_open_quote | F.array_contains("traits", "return"),
        line_ending.otherwise("\n"),
    )
    read_in_parallel = F.col("is_split") & record_end.endswith("\n").eqNullSafe(True)
    problem = (
        F.when(
            first_line.contains("\0"),
            "has zero bytes in its header, as UTF-16 text does",
        )
        .when(
            F.array_contains("traits", "invalid"),
            _INVALID_BYTES_MESSAGE.format(charset.name),
        )
        .when(first_line.isNull(), "has no header")
        .when(
            has_open_quote & header.rlike(ENDS_INSIDE_QUOTES),
            "has a header that spans lines",
        )
    )
    valid_header = F.when(problem.isNull(), header).otherwise("")
    by_layout = files_df.groupBy(valid_header, record_end, problem, read_in_parallel)
    return [
        Layout(
            tuple(sorted(map(unquote, uris))),
            charset,
            text.removeprefix(BYTE_ORDER_MARK),
            *attrs
        )
        for text, *attrs, uris in by_layout.agg(F.collect_list("address")).collect()
    ]
