"""Frequent itemset mining of flagged transitions that co-occur on a tile."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.operators.legend import Legend
from covershift.schemas import DELIVERY_KEYS
from covershift.session import materialize


def flag_cooccurrence(
    rows: DataFrame, legend: Legend, min_support: float = 0.01
) -> DataFrame:
    """Find sets of two or more flagged pairs that reach ``min_support`` in flagged deliveries."""
    item_labels = legend.ruled_codes.select(
        "code", F.concat_ws(">", *legend.axis.pair_labels()).alias("item")
    )
    baskets = materialize(
        rows.where(F.col("pixel_count") > 0)
        .join(item_labels, "code")
        .groupBy(*DELIVERY_KEYS)
        .agg(F.collect_set("item").alias("items"))
        .select("items")
    )
    # FP-growth uses ceil(support * count), so floating-point error could drop itemsets exactly at
    # the threshold. Lower minSupport slightly and apply the exact threshold in the final filter.
    itemsets = FPGrowth(minSupport=min_support * (1 - 1e-9)).fit(baskets).freqItemsets
    return itemsets.select(
        F.array_join(F.sort_array("items"), ",").alias("transitions"),
        F.size("items").alias("n_pairs"),
        F.col("freq").alias("n_deliveries"),
        F.try_divide("freq", F.lit(baskets.count())).alias("support"),
    ).where((F.col("n_pairs") > 1) & (F.col("support") >= min_support))
