"""Input tables, stored as ``<name>.parquet`` in one directory, and aggregates shared by jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covershift.operators import matrix, totals, transitions
from covershift.operators.legend import Legend
from covershift.schemas import SCHEMAS, conform_to_schema
from covershift.settings import Measures
from covershift.sources.filesystem import SharedPath
from covershift.streaming.feeds import replay_table

_LEGEND_TABLES = ("change_lookup", "cover_classes", "transition_rules")
# Broadcast threshold for the combined size of the legend's files.
MAX_LEGEND_BYTES = 4 * 2**20


class Inputs:
    """Reads tables by name from a data directory: ``Inputs(spark, data_dir)["rat_rows"]``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def path(self, table: str) -> str:
        """Return the Parquet path of ``table``."""
        return f"{self._data_dir}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    @cached_property
    def legend(self) -> Legend:
        """The legend built from the lookup, class and rule tables."""
        size = sum(
            SharedPath(self._spark, self.path(table)).size() for table in _LEGEND_TABLES
        )
        return Legend(
            *(self[table] for table in _LEGEND_TABLES), small=size <= MAX_LEGEND_BYTES
        )

    def checked(self, table: str) -> DataFrame:
        """Read ``table`` and validate its file schema against the declared schema."""
        return conform_to_schema(self._spark.read.parquet(self.path(table)), table)

    def replay(self, table: str, work_dir: str) -> DataFrame:
        """Replay ``table`` as a stream of several micro-batches."""
        return replay_table(self._spark, table, self.path(table), work_dir)

    def csv_files(self, folder: str) -> DataFrame:
        """Return the CSV files under ``folder``."""
        return self["csv_files"].where(F.col("file_path").startswith(folder))

    def county_tables(self) -> DataFrame:
        """Aggregate the tile rows into per-raster attribute tables."""
        return transitions.county_tables(self["rat_rows"], self.legend)

    def change_cells(self, measures: Measures = Measures()) -> DataFrame:
        """Return the sparse cells of each raster's change matrix."""
        return matrix.change_cells(self.county_tables(), self.legend, measures)

    def period_totals(self) -> DataFrame:
        """Return per-class pixel counts at both dates of each raster."""
        return totals.period_totals(self.county_tables(), self.legend)
