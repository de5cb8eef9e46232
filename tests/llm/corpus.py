"""Builders for small test corpora. All words, pages and questions in these tests are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba be di do fu ga ke li mo nu pa re si to vu wa ze ñá öl qui".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key text_key row size start end node copy count score quality features queue epoch "
    "position window width tokens data spans host shard _salt _slice depth symbol components "
    "code error failures n_words kept strength"
).split()


def random_words(rng: Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def prose(rng: Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def replace_every_nth_word(rng: Random, text: str, every: int, first: int = 0) -> str:
    """Replace words in ``text`` at intervals of ``every``, starting at index ``first``."""
    words = text.split()
    for index in range(first, len(words), every):
        words[index] = f"x{random_words(rng, 1)[0]}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("the caller's own") for name in CONFLICTING_COLUMNS}
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a two-partition DataFrame from (id, text[, source]) rows, plus conflicting columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(2))


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate and null IDs."""
    rng = Random(first_id)
    texts = [None, "", " \n\t ", "é", prose(rng, 250_000), "x" * 5000, "漢字 🙂 \0 end"]
    rows = list(enumerate(texts, start=first_id))
    duplicate_row = (first_id + 50, prose(rng, 70))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 50, prose(rng, 60)),
        (None, prose(rng, 65)),
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
