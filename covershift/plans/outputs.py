"""Output tables of the batch jobs, and the keys that later runs use to replace their rows."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from covershift.schemas import DELIVERY_KEYS, RASTER_KEYS
from covershift.session import materialize, resolve_output_folder
from covershift.settings import AREA_MEASURES, CELL_MEASURES, Measures
from covershift.sources.exports import Export
from covershift.sources.store import Layout, StoredTable

_RUN_RECORD_SCHEMA = (
    "unit_id string, status string, n_rows bigint, n_invalid bigint, n_unlikely bigint, "
    "change_acres double"
)


def _flat_table(*key: str, schema: str | None = None) -> partial:
    return partial(StoredTable, key=key, layout=Layout.FLAT, schema=schema)


# Tables are keyed by county unless another key is given.
TABLES = {
    "reports": partial(StoredTable, order=["sheet"]),
    "matrices": partial(StoredTable, order=RASTER_KEYS),
    "differences": partial(StoredTable, order=["early_year", "late_year"]),
    "run_differences": partial(StoredTable, order=["sheet"]),
    "totals": partial(StoredTable, order=["row_ord", "col_ord"]),
    "transitions": partial(
        StoredTable, order=[*RASTER_KEYS, "code"], layout=Layout.BY_COUNTY_SPLIT
    ),
    "pixel_counts": partial(StoredTable, order=[*RASTER_KEYS, "code"]),
    "required_fixes": partial(
        StoredTable, order=RASTER_KEYS, layout=Layout.BY_COUNTY_SPLIT
    ),
    "rat_records": partial(StoredTable, key=RASTER_KEYS, order=["record_no"]),
    "corrected_chips": _flat_table("unit_id"),
    "corrected_pixels": _flat_table("unit_id"),
    "matrix_sheets": StoredTable,
    "totals_sheets": StoredTable,
    "workbooks": StoredTable,
    "run_record": _flat_table("unit_id", schema=_RUN_RECORD_SCHEMA),
    "request_problems": _flat_table("request_id"),
    "county_problems": _flat_table("unit_id"),
    "rule_problems": _flat_table("rule_no"),
    "missing_inputs": _flat_table("unit_id"),
    "rejected_files": _flat_table("file_path"),
    "lookups": _flat_table("file_path"),
    "rejected_lookups": _flat_table("file_path"),
    "mapped_years": _flat_table("unit_id"),
    "years_quarantine": _flat_table("file_path"),
    "clean_rows": _flat_table(*DELIVERY_KEYS),
    "quarantined_rows": _flat_table(*DELIVERY_KEYS),
    "attribute_rows": partial(
        StoredTable, key=[*RASTER_KEYS, "tile_id"], layout=Layout.BY_COUNTY_SPLIT
    ),
    "published_rows": partial(
        StoredTable, order=RASTER_KEYS, layout=Layout.BY_COUNTY_SPLIT
    ),
    "release_holds": partial(
        StoredTable, order=RASTER_KEYS, layout=Layout.BY_COUNTY_SPLIT
    ),
    "fix_history": _flat_table("fix_id"),
    "cluster_means": _flat_table("cluster_no"),
    "tile_moments": _flat_table("edition"),
    "verdict_model_quality": _flat_table("model_path"),
}
# The measures that each table's values depend on. Every run records them.
_MEASURE_DEPENDENCIES = {
    **dict.fromkeys(["transitions", "totals", "totals_sheets"], AREA_MEASURES),
    **dict.fromkeys(
        ["matrices", "differences", "matrix_sheets", "required_fixes"], CELL_MEASURES
    ),
    **dict.fromkeys(["published_rows", "release_holds"], (*CELL_MEASURES, "min_share")),
    **dict.fromkeys(
        ["reports", "run_record"], (*CELL_MEASURES, "min_share", "min_ratio")
    ),
    "workbooks": CELL_MEASURES,
}


class Outputs:
    """Catalog of the tables in one output folder, e.g. ``Outputs(spark, folder)["matrices"]``.

    Data written through it is recorded as having been computed with ``measures``.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        measures: Measures = Measures(),
    ):
        self._spark = spark
        self.folder = resolve_output_folder(spark, out_dir)
        self.exports = f"{self.folder}/counties"
        self.measures = measures

    def __getitem__(self, table: str) -> StoredTable:
        measures = self.measures.only(_MEASURE_DEPENDENCIES.get(table, ()))
        return TABLES[table](self._spark, f"{self.folder}/{table}", measures=measures)

    def export(self, table: str) -> Export:
        """Return the ``Export`` for the files under ``exports`` that are listed in ``table``."""
        return Export(self.exports, self[table])

    def outdated_counties(self, rows: DataFrame, *tables: str) -> DataFrame:
        """Return the counties to recompute because any of ``tables`` used different measures.

        Raises ``ValueError`` if such a county is missing from the tile ``rows``, since its values
        would stay inconsistent with the rest.
        """
        outdated_by_table = (self[table].measured_otherwise() for table in tables)
        outdated = materialize(reduce(DataFrame.union, outdated_by_table))
        if not outdated.isEmpty():
            missing = outdated.join(
                rows.select("unit_id").distinct(), "unit_id", "left_anti"
            ).first()
            if missing:
                raise ValueError(
                    f"{self.folder} holds {missing.unit_id} as computed by {missing.measures}, and there "
                    "are no rows to compute it again from"
                )
        return outdated.select("unit_id").distinct()
