import statistics
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from covershift.operators import skew
from tests.builders import as_dict, collect_tuples
from tests.comparison import assert_same_rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows, over half of which have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 37)
    return spark.range(3000).select(
        key.alias("key"), "id", (F.hash("id") % 50).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_preserves_join_result_and_distributes_hot_key(
    spark, lopsided, as_if_large, how
):
    names_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c"), (99, "d")], ["key", "name"]
    )
    joined_df = skew.balanced_join(lopsided, names_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, lopsided.join(names_df, "key", how))
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id(), "*").collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_are_consecutive_across_partitions(lopsided, as_if_large, keys):
    numbered_df = skew.with_row_number(lopsided, "n", [F.desc("value"), "id"], keys)
    running_counts, expected = Counter(), {}
    for key, row_id, _ in sorted(
        collect_tuples(lopsided), key=lambda row: (-row[2], row[1])
    ):
        running_counts[key if keys else None] += 1
        expected[row_id] = running_counts[key if keys else None]
    assert as_dict(numbered_df, "id", "n") == expected


def test_medians_are_exact(spark):
    rng = Random(0)
    groups = {
        f"n{n}": [rng.gauss(0, 1) for _ in range(n)]
        for n in (1, 2, 3, 4, 30_000, 30_001)
    }
    groups["mostly zero"] = [0.0] * 9000 + [rng.random() for _ in range(1000)]
    groups["two values"] = [-1.0] * 20_000 + [5.0] * 20_000
    values_df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], ["k", "v"]
    )
    medians = as_dict(skew.exact_medians(values_df, ["k"], "v"), "k", "n", "median")
    assert medians == {(k, len(v)): statistics.median(v) for k, v in groups.items()}
