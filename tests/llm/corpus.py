"""Helpers for building small test corpora."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide (case-insensitively) with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "document",
    "Lines",
    "dropped",
    "point",
    "task",
    "range_no",
    "first_slot",
    "findings",
    "earlier",
    "row",
    "stretch",
    "draw",
    "length",
    "start",
    "plan",
    "copy",
    "salt",
    "digest",
    "first",
    "leader",
    "before",
    "a.`b",
    "conversation",
    "segment",
    "turns",
    "position",
    "verdict",
    "links",
    "copies",
    "matches",
    "row_id",
    "piece",
    "tape",
    "cut",
    "place",
    "band",
    "cone",
    "part",
]


def table(spark, schema, rows, partitions=3):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).repartition(partitions)


def documents(spark, texts):
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df):
    return df.select("*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def preserves_conflicting_columns(rows):
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_text(seed, n_words=80):
    """Generate synthetic sentences with skewed word frequencies, as in natural language."""
    rng = random.Random(seed)
    syllables = ["an", "er", "ti", "on", "re", "st", "lu", "mé", "ko", "ßa", "in", "de"]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(word + rng.choice(["."] + [","] + [""] * 12) for word in words)


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_share(df):
    partition_ids = df.select(F.spark_partition_id().alias("task")).toArrow()["task"]
    return max(
        entry["counts"] for entry in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)
