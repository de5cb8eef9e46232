"""Feature vectors of area shares, used to compare counties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covershift.functions.area import coalesce_zero
from covershift.functions.arrays import bind
from covershift.operators.legend import Legend
from covershift.operators.transitions import pair_pixels
from covershift.schemas import NEW_EDITION


def _share_vectors(
    rows: DataFrame, slots: DataFrame, size: int, edition: str
) -> DataFrame:
    """Compute each county's total ``pixels`` and ``shares``, indexed by zero-based code slot."""

    def compute_shares(pixels_by_slot: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(size - 1)),
            lambda slot: coalesce_zero(F.try_element_at(pixels_by_slot, slot))
            / F.col("pixels"),
        )

    return (
        pair_pixels(rows.where(F.col("edition") == edition), slots, ["unit_id"])
        .groupBy("unit_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "pixels"))).alias(
                "found"
            ),
            F.sum("pixels").alias("pixels"),
        )
        .select(
            "unit_id", "pixels", bind(F.col("found"), compute_shares).alias("shares")
        )
    )


def class_mixes(
    rows: DataFrame, legend: Legend, edition: str = NEW_EDITION
) -> DataFrame:
    """Compute each destination class's share of county area across all rasters of ``edition``."""
    slots = legend.codes.select("code", (F.col("to_ord") - 1).alias("slot"))
    return _share_vectors(rows, slots, len(legend.axis), edition)


def change_profiles(
    rows: DataFrame, legend: Legend, edition: str = NEW_EDITION
) -> DataFrame:
    """Compute each transition's share of a county's changed area, as a flat row-major matrix."""
    slots = legend.change_codes.select("code", legend.axis.slot().alias("slot"))
    return _share_vectors(rows, slots, legend.axis.n_slots, edition)
