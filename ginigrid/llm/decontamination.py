"""Finding passages of benchmark items in training documents, and cutting them out.

The benchmark becomes a suffix automaton, through which each task streams the words of its own
documents. The corpus is read once and never shuffled.

A benchmark too large for one automaton is cut into blocks, with the same result. That takes one
more pass over the corpus, however many blocks there are. A :mod:`~ginigrid.llm.window_index` says
which blocks a text shares a window with, and each distinct text is sent to those alone. Tasks build
the automata, and a block that no text is sent to is never built.
"""

import math
import re
from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from ginigrid.llm.columns import unique_column_names, text_bytes
from ginigrid.llm.spreading import meet_in_tasks, salted_lookup_join
from ginigrid.llm.suffix_automaton import SuffixAutomaton
from ginigrid.llm.window_index import build_window_index
from ginigrid.llm.window_screen import Words, normalise_text, split_words
from ginigrid.workspace import materialize, ship_library, store

# An automaton takes about a hundred times the bytes of its items, in every Python worker.
MAX_BLOCK_BYTES = 2_000_000

# A task scans so many bytes of texts, which makes it worth building its own automaton.
_TASK_BYTES = 32 << 20

# The ellipsis is itself a word, so the two sides of a cut cannot join into a new passage.
_REDACTION_MARKER = "\N{HORIZONTAL ELLIPSIS}".encode()

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_MATCH_FIELDS = {
    "longest_match": pa.int32(),
    "spans": _SPANS_TYPE,
    "item_ids": pa.list_(pa.string()),
}
_MATCHES_BY_TEXT_SCHEMA = pa.schema(
    {"digest": pa.binary(), "matches": pa.struct(_MATCH_FIELDS)}
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        **_MATCH_FIELDS,
        "clean_text": pa.binary(),
    }
)

BenchmarkItem = tuple[str | None, bytes]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Mark the words of each document that repeat a ``benchmark`` item (``item_id``, ``text``).

    A match counts once it is ``window`` words long or covers all of a shorter item. Case of A-Z,
    white space and ASCII punctuation are ignored. Adds ``n_words``; ``n_hit``, the words in such
    matches; ``longest_match``; ``spans``, the half-open word ranges hit; ``item_ids``, distinct and
    sorted as strings; and ``clean_text``, the text with an ellipsis in place of each span.

    Every row is judged alone, by its text, and no rows give none. A null or empty text has no words
    and stays as it is. An item without words matches nothing, nor does an empty benchmark; an item
    without an id hits words but is not listed. An automaton holds at most ``max_block_bytes`` of
    items, plus one item.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    ship_library(docs.sparkSession)
    matches, findings = unique_column_names(docs, "matches", "findings")
    items, n_blocks = _split_into_blocks(benchmark, max_block_bytes)
    if n_blocks == 1:
        judged = docs.withColumn(findings, _scan_single_block(items, window))
    else:
        matched = _with_matches(docs, items, window, matches)
        judged = matched.withColumn(findings, _merge_block_matches(F.col(matches)))
    added = {name: F.col(findings)[name] for name in _SCAN_RESULT_TYPE.names}
    added["clean_text"] = F.coalesce(added["clean_text"].cast("string"), "text")
    return judged.withColumns(added).drop(matches, findings)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with the spans of :func:`find_benchmark_passages` cut from their ``text``.

    A document with more than ``max_coverage`` of its words in such spans goes altogether. All other
    columns, and documents without a span, are unchanged.
    """
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    found = find_benchmark_passages(packed, benchmark, window, max_block_bytes)
    kept = found.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    cleaned = F.col("row").withField("text", F.col("clean_text"))
    return kept.select(cleaned.alias("row")).select("row.*")


def _split_into_blocks(benchmark: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """The items with their ``block``, and how many it takes for each to be within ``max_bytes``."""
    listed = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    )
    items = materialize(listed.distinct())
    size = F.length("text")
    n_blocks = 1
    while True:
        block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        loads = items.groupBy(block).agg((F.sum(size) - F.max(size)).alias("load"))
        heaviest = loads.agg(F.max("load")).first()[0] or 0
        if heaviest <= max_bytes:
            return items.withColumn("block", block), n_blocks
        n_blocks = math.ceil(1.1 * n_blocks * heaviest / max_bytes)


def _scan_single_block(block: DataFrame, window: int) -> Column:
    """The findings in ``text`` of a benchmark that is a single block."""
    automaton = _build_automaton(block.select("item_id", "text").collect(), window)
    shared = block.sparkSession.sparkContext.broadcast(automaton)

    def judge(text: bytes) -> dict:
        words = split_words(text)
        return _build_scan_result(text, words, _matches(shared.value, words))

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([judge(text.as_py()) for text in texts], _SCAN_RESULT_TYPE)

    # Otherwise a filter on the findings is pushed below them, and every text is scanned twice.
    return scan.asNondeterministic()(text_bytes())


def _with_matches(
    docs: DataFrame, items: DataFrame, window: int, output: str
) -> DataFrame:
    """Add the list of what the blocks find in each row. Only suspects are stored and shuffled."""
    digest, row_id = unique_column_names(docs, "digest", "row_id")
    index = build_window_index(items, window)
    is_suspect = index.may_match(text_bytes())
    keys = {
        digest: F.unhex(F.sha2(text_bytes(), 256)),
        row_id: F.monotonically_increasing_id(),
    }
    suspects = materialize(docs.where(is_suspect).withColumns(keys))
    texts = store(
        suspects.select(digest, text_bytes()).toDF("digest", "text").distinct(), "texts"
    )

    visits = store(index.blocks_to_visit(texts).join(texts, "digest"), "visits")
    load = F.length("digest") + F.length("text")
    schema = from_arrow_schema(_MATCHES_BY_TEXT_SCHEMA)
    scan = partial(_scan_candidates, window)
    found = meet_in_tasks(items, visits, "block", scan, schema, load, _TASK_BYTES)
    gathered = (
        found.groupBy("digest").agg(F.collect_list("matches")).toDF(digest, output)
    )
    matched = salted_lookup_join(
        suspects, store(gathered, "matches"), digest, row_id
    ).drop(*keys)
    return matched.union(docs.where(~is_suspect).withColumn(output, F.lit(None)))


def _scan_candidates(window: int, items: pa.Table, texts: pa.Table) -> pa.Table:
    automaton = _build_automaton(
        zip(items["item_id"].to_pylist(), items["text"].to_pylist()), window
    )
    found = [
        {"digest": digest.as_py(), "matches": matches}
        for digest, text in zip(texts["digest"], texts["text"])
        for matches in _matches(automaton, split_words(text.as_py()))
    ]
    return pa.Table.from_pylist(found, _MATCHES_BY_TEXT_SCHEMA)


def _merge_block_matches(matches: Column) -> Column:
    """The findings in ``text``, from the list of what each block has found there."""

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def merge(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = zip((text.as_py() for text in texts), lists.to_pylist())
        found = [
            _build_scan_result(text, split_words(text), own or []) for text, own in rows
        ]
        return pa.array(found, _SCAN_RESULT_TYPE)

    return merge.asNondeterministic()(text_bytes(), matches)


def _build_automaton(items: Iterable[BenchmarkItem], window: int) -> SuffixAutomaton:
    return SuffixAutomaton(
        [(item_id, split_words(bytes(text))) for item_id, text in items], window
    )


def _matches(automaton: SuffixAutomaton, words: Words) -> list[dict]:
    """What one automaton finds in a text, as a list of one entry; of none if it finds nothing."""
    hit = bytearray(len(words))
    windows = set()
    longest = 0
    for start, end, window, matched in automaton.occurrences(words):
        hit[start:end] = b"\x01" * (end - start)
        windows.add(window)
        longest = max(longest, matched)
    if not windows:
        return []
    items = set().union(*(automaton.owners[window] for window in windows)) - {None}
    return [
        {
            "longest_match": longest,
            "spans": _mask_to_spans(hit),
            "item_ids": list(items),
        }
    ]


def _build_scan_result(text: bytes, words: Words, found: list[dict]) -> dict:
    hit = bytearray(len(words))
    for span in (span for matches in found for span in matches["spans"]):
        hit[span["start"] : span["end"]] = b"\x01" * (span["end"] - span["start"])
    spans = _mask_to_spans(hit) if found else []
    return {
        "n_words": len(words),
        "n_hit": hit.count(1),
        "longest_match": max(
            (matches["longest_match"] for matches in found), default=0
        ),
        "spans": spans,
        "item_ids": sorted({item for matches in found for item in matches["item_ids"]}),
        "clean_text": _remove_spans(text, spans) if spans else None,
    }


def _mask_to_spans(hit: bytearray) -> list[dict]:
    return [
        {"start": run.start(), "end": run.end()} for run in re.finditer(b"\x01+", hit)
    ]


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    places = [word.span() for word in re.finditer(b"[^ ]+", normalise_text(text))]
    kept, resume = [], 0
    for span in spans:
        kept.append(text[resume : places[span["start"]][0]])
        resume = places[span["end"] - 1][1]
    return _REDACTION_MARKER.join([*kept, text[resume:]])
