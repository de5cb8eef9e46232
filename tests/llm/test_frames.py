"""Tests for joining group aggregates back to their rows without sending a hot key to one task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from covershift.llm import frames
from tests.builders import collect_tuples


def with_group_sizes(df):
    aggregates = [F.count("*").alias("size"), F.min("id").alias("first")]
    return frames.with_group_aggregates(
        df, "key", ["id"], aggregates, F.col("size") > 1
    )


def make_skewed_df(spark, n_rows: int):
    """Build a DataFrame where key -1 has a third of the rows and other keys have one or two."""
    return spark.range(n_rows).withColumn("key", F.expr("if(id % 3 = 0, -1, id div 2)"))


def test_joins_aggregates_once_per_row_of_matching_groups(spark, as_if_large):
    rows = collect_tuples(make_skewed_df(spark, 3000), "id", "key")
    sizes = Counter(key for _, key in rows)
    min_ids = {key: n for n, key in sorted(rows)[::-1]}
    expected = [
        (n, sizes[key], min_ids[key]) for n, key in sorted(rows) if sizes[key] > 1
    ]
    assert (
        sorted(
            collect_tuples(
                with_group_sizes(make_skewed_df(spark, 3000)), "id", "size", "first"
            )
        )
        == expected
    )


@pytest.mark.parametrize("n_slices", [2, 200])
def test_slice_count_scales_with_group_size(spark, monkeypatch, n_slices):
    monkeypatch.setattr(frames, "fetch", lambda rows, payloads, hot, spread: hot)
    hot_keys = with_group_sizes(
        make_skewed_df(spark, 3 * n_slices * frames.MIN_SLICE_ROWS)
    )
    assert collect_tuples(hot_keys) == [(-1, n_slices)]


def test_empty_input_returns_no_groups(spark):
    assert with_group_sizes(make_skewed_df(spark, 0)).isEmpty()
