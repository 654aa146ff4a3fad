"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ginigrid.llm.columns import document_key, unique_column_names, text_or_empty
from ginigrid.operators.joins import lookup_join
from ginigrid.workspace import store

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
# Use two 64-bit hashes: with only one, some of a trillion lines would collide with a common line.
_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove from ``text`` every line whose key occurs in at least ``min_documents`` documents.

    Lines are split on ``\\n``. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; lines whose key is shorter than ``min_length`` code points are always kept. Retained
    lines keep their content and order. Adds ``n_lines``, counted before removal, and ``n_dropped``.

    Every input row is returned. A null or empty text counts as one empty line and is returned empty,
    as is a text whose lines are all removed. Rows with the same id and text count as one document,
    and a null id is treated like any other id. Empty input gives empty output. Other columns pass
    through regardless of name, except that existing ``n_lines`` and ``n_dropped`` are overwritten.
    Lines are counted by hash, so the texts are shuffled only once.
    """
    key_col, dropped_col, lines_col = unique_column_names(
        docs, "document", "dropped", "lines"
    )
    positions_df = _find_common_line_positions(docs, min_documents, min_length).toDF(
        key_col, dropped_col
    )
    joined_df = (
        docs.withColumn(key_col, document_key())
        .join(positions_df.hint("shuffle_hash"), key_col, "left")
        .withColumns(
            {
                lines_col: _split_lines(),
                dropped_col: F.coalesce(dropped_col, F.array().cast("array<int>")),
            }
        )
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    return joined_df.withColumns(
        {
            "text": F.array_join(
                F.transform(retained_positions, lambda pos: F.get(lines_col, pos)), "\n"
            ),
            "n_lines": F.size(lines_col).cast("long"),
            "n_dropped": F.size(dropped_col).cast("long"),
        }
    ).drop(key_col, dropped_col, lines_col)


def _find_common_line_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the key of each document that contains common lines, with those lines' positions."""
    line_hashes_df = store(_hash_lines(docs, min_length), "line-hashes")
    common_hashes_df = (
        line_hashes_df.groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            F.count_distinct("document").alias("n_documents"),
            F.count("*").alias("n_lines"),
        )
        .filter(F.col("n_documents") >= min_documents)
    )
    matched_df = lookup_join(
        line_hashes_df, common_hashes_df, _LINE_HASH_COLUMNS, "inner", matches="n_lines"
    )
    return matched_df.groupBy("document").agg(F.collect_set("position"))


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", F.posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(_ASCII_WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", _ascii_lower(F.col("line")))
        .select(
            "document", "position", F.xxhash64("line"), F.xxhash64(F.lit(1), "line")
        )
        .toDF("document", "position", *_LINE_HASH_COLUMNS)
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only.

    ``lower`` is much faster than ``translate`` but also lowercases non-ASCII letters, so it is used
    only for pure ASCII text.
    """
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )
