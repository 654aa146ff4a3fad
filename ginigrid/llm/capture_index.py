"""A two-level index from URL keys to the locations of archived records.

Captures are sorted by key and formatted as CDXJ lines, ``<key> <timestamp> <json>``. Each task
writes one *part* of gzipped blocks, along with a *directory*: a sparse index with one entry per
block. A lookup binary-searches the list of parts, then the part's directory, and reads only the
blocks that may contain its keys.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.llm.gzip_members import MemberReader, MemberWriter, commit_files
from ginigrid.llm.row_streams import map_rows
from ginigrid.llm.url_keys import KEY_RANGE_FUNCTIONS
from ginigrid.workspace import collect_bounded, store

MAX_PARTS = 100_000

# Directories store only a key prefix to bound their size. CDXJ lines store the full key.
_DIRECTORY_KEY_LENGTH = 200
_PARTS_SCHEMA = (
    "first_key string, last_key string, directory_file string, directory_length bigint"
)


def write_index(
    captures: DataFrame, folder: str, timestamp: str, block_lines: int
) -> None:
    """Write an index of rows with a ``url_key`` and a ``capture`` struct, which must be unique.

    Rows are range-partitioned by both key and capture, so a hot URL can span multiple parts.
    """
    lines = captures.select("url_key", F.to_json("capture").alias("capture"))
    sorted_lines = lines.repartitionByRange(*lines.columns).sortWithinPartitions(
        *lines.columns
    )
    write_part = partial(_write_part, folder, timestamp, block_lines)
    parts = store(
        map_rows(sorted_lines, write_part, f"{_PARTS_SCHEMA}, blocks_file string"),
        "index-parts",
    )
    commit_files(
        parts.selectExpr("explode(array(directory_file, blocks_file))"), folder
    )
    parts.drop("blocks_file").write.parquet(f"{folder}/parts")


def search_index(
    urls: DataFrame, folder: str, match: str, capture_type: str
) -> DataFrame:
    """Return ``url_key`` and ``capture`` for each line matching any ``url``, without duplicates."""
    if match not in KEY_RANGE_FUNCTIONS:
        raise ValueError(
            f"match is one of {', '.join(KEY_RANGE_FUNCTIONS)}, not {match!r}"
        )
    parts_df = urls.sparkSession.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/parts")
    parts = sorted(map(tuple, collect_bounded(parts_df, "index parts", MAX_PARTS)))
    route = partial(_route, parts, KEY_RANGE_FUNCTIONS[match])
    searches = (
        map_rows(
            urls.select("url").distinct(), route, "part int, low string, high string"
        )
        .repartitionById(max(len(parts), 1), "part")
        .sortWithinPartitions("part", "low", "high")
    )
    matches = map_rows(
        searches,
        partial(_search_partition, folder, parts),
        "url_key string, capture string",
    )
    return matches.withColumn("capture", F.from_json("capture", capture_type))


def _write_part(
    folder: str, timestamp: str, block_lines: int, rows: Iterator
) -> Iterator[tuple]:
    directory = []
    with MemberWriter(folder, ".cdxj.gz") as block_writer:
        while block := list(islice(rows, block_lines)):
            text = "".join(f"{key} {timestamp} {capture}\n" for key, capture in block)
            min_key, max_key = (
                key[:_DIRECTORY_KEY_LENGTH] for key, _ in (block[0], block[-1])
            )
            directory.append((min_key, max_key, *block_writer.append(text.encode())))
    if directory:
        with MemberWriter(folder, ".idx.gz") as directory_writer:
            directory_file, _, directory_length = directory_writer.append(
                "\n".join(map(json.dumps, directory)).encode()
            )
        first_key, _, blocks_file, *_ = directory[0]
        yield first_key, directory[-1][1], directory_file, directory_length, blocks_file


def _find_overlapping_entries(entries: list, low: str, high: str) -> range:
    """Return the indices of sorted (first key, last key, ...) entries that may overlap a range."""
    start = bisect_left(entries, low[:_DIRECTORY_KEY_LENGTH], key=itemgetter(1))
    return range(start, bisect_right(entries, high, key=itemgetter(0)))


def _route(parts: list, ranges_of: Callable, urls: Iterator) -> Iterator[tuple]:
    for (url,) in urls:
        for low, high in ranges_of(url):
            for part_index in _find_overlapping_entries(parts, low, high):
                yield part_index, low, high


def _search_partition(folder: str, parts: list, searches: Iterator) -> Iterator[tuple]:
    with MemberReader(folder) as reader:

        @lru_cache(maxsize=2)
        def read_block(*location: object) -> list[list[str]]:
            return [
                line.split(" ", 2)
                for line in reader.read(*location).decode().splitlines()
            ]

        for part_index, key_ranges in groupby(searches, itemgetter(0)):
            _, _, directory_file, directory_length = parts[part_index]
            directory = [
                json.loads(line)
                for line in reader.read(
                    directory_file, 0, directory_length
                ).splitlines()
            ]
            # Ranges are sorted by lower bound, so resuming after the last match avoids duplicates.
            next_block, next_line = 0, 0
            for _, low, high in key_ranges:
                block_range = _find_overlapping_entries(directory, low, high)
                for block_index in range(
                    max(block_range.start, next_block), block_range.stop
                ):
                    lines = read_block(*directory[block_index][2:])
                    resume_offset = next_line if block_index == next_block else 0
                    start = bisect_left(lines, low, resume_offset, key=itemgetter(0))
                    stop = bisect_right(lines, high, start, key=itemgetter(0))
                    if start < stop:
                        yield from (
                            (key, capture) for key, _, capture in lines[start:stop]
                        )
                        next_block, next_line = block_index, stop
