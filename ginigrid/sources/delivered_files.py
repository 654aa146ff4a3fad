"""Read directories of source files, tagging each row with its file name and input order."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from ginigrid.errors import LayoutError, TooManyRowsError
from ginigrid.limits import max_broadcast_rows
from ginigrid.operators.joins import lookup_join
from ginigrid.operators.reshape import union_by_name
from ginigrid.operators.slices import exclusive_running_sum
from ginigrid.sources import quoted_lines
from ginigrid.sources.charsets import Charset, charset_named
from ginigrid.sources.layouts import (
    DEFAULT_TEXT_FORMAT,
    Layout,
    TextFormat,
    detect_layouts,
)
from ginigrid.sources.tables import build_string_schema
from ginigrid.sources.yearly_files import Manifest
from ginigrid.storage import GlobMatch, StoragePath, as_glob
from ginigrid.workspace import collect_bounded

log = logging.getLogger(__name__)

FILE_METADATA_COLUMNS = ("row_no", "file_id", "file_name", "modified_at")

# The file count is capped because a single task assigns file IDs and the driver holds all paths.
MAX_FILES = 1_000_000

_SUCCESS_MARKER = "_SUCCESS"

# A row number packs the offset of the row's input split, in 64 KiB blocks, above a 31-bit counter.
# This orders up to 256 TiB without a shuffle, provided no split is smaller than one block.
_BLOCK_BITS, _COUNTER_BITS = 16, 31

_VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class SourceFiles:
    """Reader for the files directly in ``folder`` whose names match the glob ``pattern``.

    A match may also be a directory of part files, each with a header, which is treated as one
    source file. If a ``years`` manifest is given, it determines which files are read: ``absent``
    holds listed files that are missing, and ``unlisted`` holds matches not in the manifest. A file
    that Spark would silently skip raises an error naming it. Every read method returns the
    ``FILE_METADATA_COLUMNS`` first.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pattern: str,
        years: Manifest | None = None,
        text_format: TextFormat = DEFAULT_TEXT_FORMAT,
    ) -> None:
        self.spark = spark
        self.pattern = pattern
        self.years = years
        self.text_format = text_format
        source_dir = StoragePath(spark, folder)
        self.folder = source_dir.qualified()
        pattern_matches = [
            match
            for match in source_dir.matches(pattern, MAX_FILES)
            if match.name != _SUCCESS_MARKER
        ]
        self._matches = pattern_matches
        if years is not None:
            self._matches = [
                match
                for match in source_dir.matches("*", MAX_FILES)
                if match.name in years
            ]
        selected_names = {match.name for match in self._matches}
        self.absent = sorted(set(years or ()) - selected_names)
        self.unlisted = [
            match.name for match in pattern_matches if match.name not in selected_names
        ]
        for name in self.absent:
            log.warning("%s, listed for %d, is not in %s", name, years[name], folder)
        for name in self.unlisted:
            log.warning("%s in %s is listed for no year and is not read", name, folder)
        if not self._matches:
            raise LayoutError(f"no files match {folder}/{pattern}")
        for match in self._matches:
            self._require_readable(match)
        self._binary = (
            self._reader().format("binaryFile").load(self._globs(self._matches))
        )
        n_files = len(self._binary.inputFiles())
        if n_files > MAX_FILES:
            raise TooManyRowsError(
                f"expected at most {MAX_FILES} files under {folder}/{pattern}"
            )
        self._listing = _list_files(self._binary, self.folder)
        self._listing_is_small = n_files <= max_broadcast_rows(spark)

    def signature(self) -> str:
        """Return a fingerprint that changes when a file is added, removed, rewritten or reconfigured."""
        return f"{self.text_format}\n" + "".join(
            f"{self.folder}/{match.name} of {(self.years or {}).get(match.name)}: "
            f"{match[2:] if match.is_file else self._path(match).signature()}\n"
            for match in self._matches
        )

    @cached_property
    def set_aside(self) -> dict[str, str]:
        """Mapping of file name to reason for CSV files that cannot be read in the declared format."""
        return dict.fromkeys(self._unclosed(), "has a quote that is never closed") | {
            self.name_of(path): layout.problem
            for layout in self._found_layouts
            if layout.problem
            for path in layout.paths
        }

    @cached_property
    def layouts(self) -> list[Layout]:
        """Readable CSV files grouped by layout. Raises if unreadable files cannot be skipped."""
        readable_layouts = [
            replace(layout, paths=paths)
            for layout in self._found_layouts
            if (
                paths := tuple(
                    p for p in layout.paths if self.name_of(p) not in self.set_aside
                )
            )
        ]
        self.refuse_or_report(self.set_aside, any_left=bool(readable_layouts))
        return sorted(readable_layouts, key=lambda layout: layout.paths)

    def refuse_or_report(
        self, errors_by_file: Mapping[str, str], any_left: bool
    ) -> None:
        """Log unreadable files, or raise if they cannot be skipped or no readable file remains."""
        messages = [
            f"{name} {reason}" for name, reason in sorted(errors_by_file.items())
        ]
        if not any_left or (messages and not self.text_format.set_aside):
            raise LayoutError(
                f"in {self.folder}, {'; '.join(messages) or 'no file has a line'}"
            )
        for message in messages:
            log.warning("in %s, %s and is set aside", self.folder, message)

    def name_of(self, path: str) -> str:
        """Return the source file name for a file path or part-file path."""
        return path[len(self.folder) + 1 :].partition("/")[0]

    def lines(self) -> DataFrame:
        """Read each record as one CSV line in ``line_text``, including headers."""
        return union_by_name(
            [self._lines_of(layout) for layout in self._whatever_the_header()]
        )

    def headers(self) -> DataFrame:
        """Return the ``file_name`` and first line (``header_text``) of each source file."""
        headers: dict[str, str] = {}
        for layout in self.layouts:
            for name in map(self.name_of, layout.paths):
                if headers.setdefault(name, layout.header) != layout.header:
                    raise LayoutError(f"the parts of {name} have different headers")
        columns = {"file_name": list(headers), "header_text": list(headers.values())}
        return self.spark.createDataFrame(pa.table(columns))

    def lines_under_headers(self) -> DataFrame:
        """Return :meth:`lines` with every occurrence of the :meth:`headers` filtered out."""
        # Multiline records are re-quoted when read, so ignore quotes in the comparison.
        headers = {layout.header.replace('"', "") for layout in self.layouts}
        return self.lines().filter(~F.replace("line_text", F.lit('"')).isin(*headers))

    def fields(
        self, column_names: Sequence[str], layout: Layout | None = None
    ) -> DataFrame:
        """Read the data rows of one layout (default: all) as string columns named by position."""
        if layout is None:
            return union_by_name(
                [
                    self.fields(column_names, merged)
                    for merged in self._whatever_the_header()
                ]
            )
        if layout.shared:
            records_df = self._shared_records(
                layout, build_string_schema(column_names)
            ).filter("NOT is_header")
            return records_df.select(*FILE_METADATA_COLUMNS, "row.*")
        reader = (
            self._reader()
            .schema(build_string_schema(column_names))
            .options(header=True, **layout.options)
        )
        columns = [
            layout.charset.mend(F.col(name)).alias(name) for name in column_names
        ]
        return self._with_origin(reader.csv(list(map(as_glob, layout.paths))), *columns)

    def contents(self, max_bytes: int | None = None) -> DataFrame:
        """Read each file as ``file_bytes``, skipping any over ``max_bytes``. Fails above 2 GB."""
        files_df = self._binary
        if max_bytes is not None:
            files_df = files_df.filter(F.col("length") <= max_bytes)
        return self._with_origin(files_df, F.col("content").alias("file_bytes"))

    def locations(self) -> DataFrame:
        """Return each file's ``file_id``, ``file_name``, ``modified_at``, ``path`` and ``length``."""
        return self._listing.select(
            "file_id", "file_name", "modified_at", "path", "length"
        )

    @cached_property
    def _found_layouts(self) -> list[Layout]:
        matches_by_charset, layouts = defaultdict(list), []
        for match in self._matches:
            matches_by_charset[self.text_format.charset_of(match.name)].append(match)
        for charset, matches in matches_by_charset.items():
            layouts += self._look_over(self._globs(matches), charset)
        fallback = self.text_format.fallback_charset
        invalid_globs = [
            as_glob(path)
            for layout in layouts
            if layout.has_invalid_bytes
            for path in layout.paths
        ]
        if fallback and invalid_globs:
            layouts = [layout for layout in layouts if not layout.has_invalid_bytes]
            layouts += self._look_over(invalid_globs, charset_named(fallback))
        return layouts

    def _look_over(self, globs: list[str], charset: Charset) -> list[Layout]:
        raw_df = self._reader().text(globs, lineSep="\n")
        return detect_layouts(raw_df, charset, self.text_format.quoted_line_breaks)

    def _unclosed(self) -> list[str]:
        """Return the multiline files in which an unclosed quote would consume later records."""
        multiline_layouts = [
            layout
            for layout in self._found_layouts
            if layout.record_end and not layout.problem
        ]
        if not multiline_layouts:
            return []
        lines_df = self._cut_at_line_feeds(
            [p for layout in multiline_layouts for p in layout.paths], F.col("value")
        )
        unclosed_df = quoted_lines.unclosed_files(lines_df)
        return [name for (name,) in collect_bounded(unclosed_df, "files", MAX_FILES)]

    def _shared_records(self, layout: Layout, schema: str, **options: str) -> DataFrame:
        """Parse records of files split across tasks into a ``row`` struct and an ``is_header`` flag."""
        lines_df = self._cut_at_line_feeds(
            layout.paths, layout.charset.decode(F.col("value"))
        )
        parsed_row = F.from_csv("line_text", schema, {"escape": '"', **options})
        return quoted_lines.whole_records(lines_df, layout.record_end).withColumn(
            "row", parsed_row
        )

    def _cut_at_line_feeds(self, paths: Sequence[str], line_col: Column) -> DataFrame:
        scan_df = self._reader().text(list(map(as_glob, paths)), lineSep="\n")
        return self._with_origin(scan_df, line_col.alias("line_text"))

    def _whatever_the_header(self) -> list[Layout]:
        """Merge layouts that differ only by header, keeping the header with the most columns."""
        merged: dict[tuple, Layout] = {}
        for layout in sorted(self.layouts, key=lambda layout: len(layout.names)):
            key = layout.charset, layout.record_end, layout.shared
            existing_paths = merged[key].paths if key in merged else ()
            merged[key] = replace(layout, paths=existing_paths + layout.paths)
        return list(merged.values())

    def _lines_of(self, layout: Layout) -> DataFrame:
        globs = list(map(as_glob, layout.paths))
        schema = build_string_schema(f"field_{i}" for i in range(len(layout.names)))
        if layout.shared:
            records_df = self._shared_records(
                layout, schema, ignoreLeadingWhiteSpace="true"
            )
            return records_df.select(
                *FILE_METADATA_COLUMNS,
                F.to_csv("row", _VERBATIM_CSV_OPTIONS).alias("line_text"),
            )
        if layout.record_end is None:
            scan_df = self._reader().text(globs)
            line_col = layout.charset.decode(F.col("value"))
        else:
            scan_df = self._reader().csv(
                globs, schema, ignoreLeadingWhiteSpace=True, **layout.options
            )
            line_col = layout.charset.mend(
                F.to_csv(F.struct("*"), _VERBATIM_CSV_OPTIONS)
            )
        return self._with_origin(scan_df, line_col.alias("line_text"))

    def _path(self, match: GlobMatch) -> StoragePath:
        return StoragePath(self.spark, f"{self.folder}/{match.name}")

    def _globs(self, matches: Sequence[GlobMatch]) -> list[str]:
        return [as_glob(f"{self.folder}/{match.name}") for match in matches]

    def _require_readable(self, match: GlobMatch) -> None:
        if match.name.startswith(("_", ".")) or match.name.endswith("._COPYING_"):
            raise LayoutError(
                f"Spark would skip {match.name} in {self.folder}; rename it"
            )
        if not (match.length > 0 if match.is_file else self._path(match).has_files()):
            raise LayoutError(f"{match.name} in {self.folder} is empty")

    def _reader(self) -> DataFrameReader:
        """Return a reader that loads files recursively, with partition discovery disabled."""
        return self.spark.read.option("recursiveFileLookup", True)

    def _with_origin(self, scan_df: DataFrame, *columns: Column) -> DataFrame:
        with_position_df = scan_df.select(
            F.struct(*columns).alias("row"),
            F.col("_metadata.file_path").alias("address"),
            F.shiftright("_metadata.file_block_start", _BLOCK_BITS).alias("block"),
            F.monotonically_increasing_id()
            .bitwiseAND(2**_COUNTER_BITS - 1)
            .alias("counter"),
        )
        listing_df = self._listing.hint(
            "broadcast" if self._listing_is_small else "merge"
        )
        row_no = F.expr(f"shiftleft(first_block + block, {_COUNTER_BITS}) + counter")
        numbered_df = with_position_df.join(listing_df, "address", "left").withColumn(
            "row_no", row_no
        )
        return numbered_df.select(*FILE_METADATA_COLUMNS, "row.*")


def with_record_numbers(df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Add ``record_no``, the 1-based position of each ``row_no`` among all rows of ``scan_df``.

    Row numbers are already consecutive within each run of an input split, so this only needs a
    cumulative sum of the run sizes and avoids sorting the rows.
    """
    run_id = F.shiftright("row_no", quoted_lines.RUN_BITS).alias("run")
    runs_df = scan_df.groupBy(run_id).agg(
        F.count("*").alias("n"), F.min("row_no").alias("first")
    )
    offset = exclusive_running_sum("n", Window.orderBy("run")) + 1 - F.col("first")
    with_offset_df = lookup_join(
        df.select("*", run_id), runs_df.select("run", offset.alias("shift")), ["run"]
    )
    return with_offset_df.selectExpr(*df.columns, "row_no + shift AS record_no")


def _list_files(binary_df: DataFrame, folder: str) -> DataFrame:
    """Return one row per physical file, numbered in name order, without reading file contents."""
    relative_path = F.substring("path", len(folder) + 2, F.length("path"))
    file_name = F.substring_index(relative_path, "/", 1)
    name_window = Window.orderBy(file_name, "path")
    return binary_df.select(
        F.row_number().over(name_window).cast("bigint").alias("file_id"),
        "path",
        "length",
        file_name.alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("_metadata.file_path").alias("address"),
        exclusive_running_sum(
            F.shiftright("length", _BLOCK_BITS) + 1, name_window
        ).alias("first_block"),
    )
