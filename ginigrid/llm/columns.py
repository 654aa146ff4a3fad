"""Column expressions shared by the corpus operators."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names, appending underscores to avoid collisions with ``df``."""
    existing_names = {name.lower() for name in df.columns}
    names = []
    for name in base_names:
        while name in existing_names:
            name += "_"
        names.append(name)
    return names


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal of any length from JSON, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return the UTF-8 bytes of :func:`text_or_empty`."""
    return text_or_empty(name).cast("binary")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def document_key() -> Column:
    """Build a composite key that identifies a document even if its ID is null or duplicated.

    Keys sort by ``doc_id``, nulls last, and are null-safe in joins. They are cast to the type they
    would have after a Parquet round trip; otherwise a join would add a cast and an extra shuffle.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(text_or_empty()))
    return key.cast("struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>")


def hash_fraction(seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom value in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
