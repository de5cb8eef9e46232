"""Review delivery folders on disk, reading the lookup and mapped years from CSV files."""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covershift.functions.paths import RAT_SUFFIX
from covershift.functions.text import parse_year
from covershift.operators.counties import resolve_units
from covershift.operators.legend import Legend
from covershift.plans.intake import load_rat_files
from covershift.plans.outputs import Outputs
from covershift.plans.review import Review
from covershift.schemas import SCHEMAS
from covershift.session import materialize
from covershift.settings import Settings
from covershift.sources import spreadsheets
from covershift.sources.folders import InputFolders

log = logging.getLogger(__name__)


class FolderReview:
    """Runs reviews configured by a ``Settings`` instance."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark = spark
        self._settings = settings
        self._folders = InputFolders(spark, settings.editions)
        self.outputs = Outputs(spark, settings.output, settings.measures)

    def review(
        self,
        counties: str | None = None,
        county_file: str | None = None,
        column: str | None = None,
    ) -> DataFrame:
        """Write reports for the given counties, then export and list their workbooks.

        Counties are read from ``column`` of the CSV ``county_file`` if both are given, and
        otherwise from the comma-separated ``counties``.
        """
        if not counties and not (county_file and column):
            raise ValueError(
                "Name the counties in a list, or give a CSV file and its column"
            )
        files = self._spark.createDataFrame([], SCHEMAS["csv_files"])
        if county_file and column:
            files = spreadsheets.read_csv_files(self._spark, county_file)
            files = files.withColumn("file_path", F.lit(county_file))
        request = self._spark.createDataFrame(
            [(0, None, counties, county_file, column)], SCHEMAS["qa_requests"]
        )
        resolved = resolve_units(spreadsheets.read_units(request, files), self.years)
        self._review.run_requests(materialize(resolved), self._folders)
        return (
            self.outputs["workbooks"].last_written().select("unit_id", "path", "sheets")
        )

    def review_all(self, batches: int, retry_failed: bool = False) -> DataFrame:
        """Review all counties with mapped years, resuming any earlier run; return the run log."""
        years, folders = self.years, self._folders
        return self._review.run_in_batches(
            years, folders, batches, retry_failed=retry_failed
        )

    def review_delivered(self, years: Sequence[int] | None = None) -> DataFrame:
        """Review all delivered files, with or without mapped years, and list the workbooks."""
        self._review.run_loaded(
            load_rat_files(self._folders.read(RAT_SUFFIX), self.outputs), years
        )
        return (
            self.outputs["workbooks"].last_written().select("unit_id", "path", "sheets")
        )

    def ingest(self) -> DataFrame:
        """Load every attribute table in the folders into ``rat_records`` and return that table."""
        load_rat_files(self._folders.read(RAT_SUFFIX), self.outputs)
        return self.outputs["rat_records"].read()

    @cached_property
    def legend(self) -> Legend:
        """The legend built from the lookup file and the configured classes and rules."""
        settings = self._settings
        lookup = spreadsheets.read_lookup(
            self._sheet(settings.lookup, spreadsheets.LOOKUP_COLUMNS)
        )
        lookup = materialize(lookup)
        if n_skipped := lookup.where(F.col("status") != "ok").count():
            log.warning(
                "%s: skipped %d bad or repeated codes", settings.lookup, n_skipped
            )
        classes = [
            (n, *names) for n, names in enumerate(settings.classes.items(), start=1)
        ]
        rules = [
            (g.severity, g.color, *pair)
            for g in settings.rules
            for pair in g.transitions
        ]
        numbered_rules = [(n, *rule) for n, rule in enumerate(rules, start=1)]
        return Legend(
            lookup.where(F.col("status") == "ok"),
            (
                self._spark.createDataFrame(classes, SCHEMAS["cover_classes"])
                if classes
                else None
            ),
            self._spark.createDataFrame(numbered_rules, SCHEMAS["transition_rules"]),
        )

    @cached_property
    def years(self) -> DataFrame:
        """The mapped years, deduplicated by keeping each county's last row in the CSV."""
        headers = {name: header for header, name in self._year_names.items()}
        year_aggs = [
            F.max_by(parse_year(F.col(name)), "line_no").alias(name) for name in headers
        ]
        headers["unit_id"] = spreadsheets.YEAR_COLUMNS["unit_id"]
        records = spreadsheets.read_records(
            self._sheet(self._settings.years, headers), **headers
        )
        return records.where(F.col("unit_id") != "").groupBy("unit_id").agg(*year_aggs)

    @cached_property
    def _year_names(self) -> dict[str, str]:
        """A mapping from each CSV year header used by an edition to an internal column name."""
        settings = self._settings
        headers = {
            header
            for edition in settings.editions
            for header in settings.years_of(edition)
        }
        return {
            header: f"t{index}" for index, header in enumerate(sorted(headers), start=1)
        }

    @cached_property
    def _review(self) -> Review:
        settings = self._settings
        year_cols_by_edition = {
            edition: [self._year_names[header] for header in settings.years_of(edition)]
            for edition in settings.editions
        }
        return Review(
            self.legend, self.outputs, year_cols_by_edition, settings.workbook_name
        )

    def _sheet(self, path: str, columns: dict[str, str]) -> DataFrame:
        files = spreadsheets.read_csv_files(self._spark, path)
        if files.isEmpty():
            raise ValueError(f"{path} is empty")
        if invalid_file := spreadsheets.find_files_missing_columns(
            files, columns
        ).first():
            raise ValueError(f"{path} lacks the columns {invalid_file.missing_columns}")
        return files
