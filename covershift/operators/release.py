"""Determine each county's release status and remaining blockers after fixes and review verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covershift.functions.labels import INVALID
from covershift.functions.text import normalize_verdict
from covershift.operators.flags import flag_significance, flag_transitions
from covershift.operators.legend import Legend
from covershift.schemas import DELIVERY_KEYS, RASTER_KEYS
from covershift.settings import Measures

RELEASED = "released"
ERROR, REAL, OPEN = "error", "real", "open"
COVERAGE_GAP_TYPES = ("missing", "unexpected", "short", "excess")

_FLAG_KEYS = [*RASTER_KEYS, "from_class", "to_class"]


def flag_verdicts(reviews: DataFrame, fixes: DataFrame, legend: Legend) -> DataFrame:
    """Aggregate review verdicts into one ``finding`` per raster and flagged transition.

    Uses the latest verdict per delivery and code, unless a later fix has superseded it. The finding
    is ``error`` if any of these verdicts is an error, and ``real`` otherwise.
    """
    review = F.struct("reviewed_at", "review_id", normalize_verdict().alias("verdict"))
    verdict = F.col("latest.verdict")
    latest_fixes = fixes.groupBy(*DELIVERY_KEYS).agg(
        F.max("issued_at").alias("fixed_at")
    )
    is_current = F.isnull("fixed_at") | (
        F.col("fixed_at") <= F.col("latest.reviewed_at")
    )
    return (
        reviews.join(legend.ruled_codes, "code")
        .groupBy(*DELIVERY_KEYS, "code", *legend.axis.pair_labels())
        .agg(F.max(review).alias("latest"))
        .join(latest_fixes, DELIVERY_KEYS, "left")
        .where(is_current & verdict.isin(ERROR, REAL))
        .groupBy(*_FLAG_KEYS)
        .agg(
            F.when(F.bool_or(verdict == ERROR), ERROR).otherwise(REAL).alias("finding")
        )
    )


def release_findings(
    coverage: DataFrame,
    cells: DataFrame,
    verdicts: DataFrame,
    legend: Legend,
    measures: Measures,
) -> DataFrame:
    """Return a ``finding`` for each gap in ``tile_coverage`` and each severe flag in ``change_cells``.

    Gap rows include ``tile_id``; flag rows include the class pair and ``acres``. Invalid transitions
    are ``invalid`` regardless of verdicts. Significant unlikely ones are ``error``, ``real`` or ``open``.
    """
    gaps = coverage.where(F.col("problem").isin(*COVERAGE_GAP_TYPES))
    invalid = flag_transitions(cells, legend).where(F.col("severity") == INVALID)
    unlikely = flag_significance(cells, legend, measures).join(
        verdicts, _FLAG_KEYS, "left"
    )
    flags = unlikely.select(
        *_FLAG_KEYS, "acres", F.coalesce("finding", F.lit(OPEN)).alias("finding")
    )
    flags = flags.union(
        invalid.select(*RASTER_KEYS, *legend.axis.pair_labels(), "acres", "severity")
    )
    return gaps.select(*DELIVERY_KEYS, F.col("problem").alias("finding")).unionByName(
        flags, True
    )


def release_status(counties: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each county's ``status`` and finding counts. ``counties`` must include ``has_rows``."""
    finding = F.col("finding")
    counts = {"n_gaps": F.count_if(finding.isin(*COVERAGE_GAP_TYPES))}
    counts |= {
        f"n_{kind}": F.count_if(finding == kind)
        for kind in (INVALID, ERROR, REAL, OPEN)
    }
    status = (
        F.when((F.count_if("has_rows") == 0) | (counts["n_gaps"] > 0), "incomplete")
        .when(counts["n_invalid"] + counts["n_error"] > 0, "fix")
        .when(counts["n_open"] > 0, "inspect")
        .otherwise(RELEASED)
    )
    return (
        counties.unionByName(
            findings.select("unit_id", "finding"), allowMissingColumns=True
        )
        .groupBy("unit_id")
        .agg(
            status.alias("status"),
            *[count.alias(name) for name, count in counts.items()],
        )
    )
