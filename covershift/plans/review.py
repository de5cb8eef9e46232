"""Review pipeline that builds and stores county reports from attribute-table files."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covershift.functions.paths import RAT_SUFFIX
from covershift.functions.years import EDITION_YEARS, years_in_order
from covershift.operators.counties import rat_manifest
from covershift.operators.legend import Legend
from covershift.operators.matrix import count_positions
from covershift.operators.report import report_rows, report_summary
from covershift.operators.transitions import county_tables
from covershift.plans.inputs import Inputs
from covershift.plans.intake import (
    load_archive,
    load_rat_files,
    resolve_requested_units,
)
from covershift.plans.outputs import Outputs
from covershift.session import cached, materialize
from covershift.settings import Measures
from covershift.sources import dbase
from covershift.sources.folders import ArchivedFiles, FileSource, InputFolders
from covershift.sources.workbooks import build_workbooks

DONE = "done"
BAD_YEARS = "bad_years"
OPEN_REVIEW_MEASURES = Measures(shared_codes="sum", min_share=0.0001, min_ratio=0.02)
_RULES_TO_LOG = 50

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Review:
    """Runs county reviews and writes the results to ``outputs``, using its measures.

    ``edition_years`` maps each edition to the mapped-year columns it covers. Reports are written to
    the ``reports`` table, and problems to ``request_problems``, ``county_problems`` and
    ``rule_problems``. A failed county keeps its previous report and does not block the others.
    If ``workbook_name`` is set, each report is also exported as a workbook.
    """

    legend: Legend
    outputs: Outputs
    edition_years: Mapping[str, Sequence[str]] = field(
        default_factory=EDITION_YEARS.copy
    )
    workbook_name: str | None = None

    def requested_files(self, resolved: DataFrame) -> DataFrame:
        """Return the ``unit_id`` and ``file_path`` of each file that ``run_requests`` will read."""
        return self._manifest(_requested_years(resolved))

    def run_requests(self, resolved: DataFrame, source: FileSource) -> DataFrame:
        """Review the counties in a materialized ``resolve_units`` result; return the stored reports."""
        self._check_rules()
        rejected = resolved.where(F.col("status") != "ok").select(
            "request_id", "unit_id", "status"
        )
        self.outputs["request_problems"].replace(rejected, covering=resolved)
        self._review(
            _requested_years(resolved), source.fetch(self.requested_files(resolved))
        )
        return self.outputs["reports"].last_written()

    def run_in_batches(
        self,
        years: DataFrame,
        source: FileSource,
        batches: int,
        limit: int | None = None,
        retry_failed: bool = False,
    ) -> DataFrame:
        """Review the counties in ``years`` that are not yet in ``run_record``, and return that table.

        Counties are hash-partitioned into ``batches`` once. A batch is checkpointed only after its
        reports are committed, so an interrupted run loses at most one batch of work.
        ``limit`` caps the number of batches in this call. ``retry_failed`` reprocesses failed
        counties. Counties reviewed with different measures are always reprocessed.
        """
        checkpoint = self.outputs["run_record"]
        if not checkpoint.exists():
            self._check_rules()
        processed = (
            checkpoint.read().where(F.col("status") == DONE)
            if retry_failed
            else checkpoint.read()
        )
        processed = processed.join(
            checkpoint.measured_otherwise(), "unit_id", "left_anti"
        )
        pending = materialize(years.join(processed, "unit_id", "left_anti"))
        batch_col = F.pmod(F.xxhash64("unit_id"), F.lit(batches))
        batch_ids = sorted(
            batch_id for (batch_id,) in pending.select(batch_col).distinct().collect()
        )[:limit]
        manifest = self._manifest(pending.where(batch_col.isin(batch_ids))).withColumn(
            "batch", batch_col
        )
        with source.fetching_batches(manifest) as fetch:
            for batch_id in batch_ids:
                statuses = self._review(
                    pending.where(batch_col == batch_id), fetch(batch_id)
                )
                summary = report_summary(self.outputs["reports"].last_written())
                checkpoint.replace(statuses.join(summary, "unit_id", "left"))
                log.info("Finished batch %d of %d", batch_id + 1, batches)
        return checkpoint.read()

    def run_loaded(
        self, audit: DataFrame, years: Sequence[int] | None = None
    ) -> DataFrame:
        """Review the records that ``load_rat_files`` just wrote, and return the reports.

        Mapped years are not required. If ``years`` is given, only periods that both start and end
        in one of those years are included.
        """
        self._check_rules()
        records = self.outputs["rat_records"].last_written()
        if years is not None:
            early_matches, late_matches = (
                F.col(name).isin(list(years)) for name in ("early_year", "late_year")
            )
            records = records.where(early_matches & late_matches)
        self._store(records, audit.select("raster.unit_id").dropna())
        return self.outputs["reports"].last_written()

    def _check_rules(self) -> None:
        problems_table = self.outputs["rule_problems"].overwrite(
            self.legend.unknown_class_rules()
        )
        for rule in problems_table.read().take(_RULES_TO_LOG):
            message = "Rule %d names an unknown class and flags nothing: %r to %r"
            log.warning(message, rule.rule_no, rule.from_name, rule.to_name)

    def _manifest(self, years: DataFrame) -> DataFrame:
        valid_years = years.where(years_in_order(self.edition_years))
        return rat_manifest(valid_years, self.edition_years).select(
            "unit_id", "file_path"
        )

    def _review(self, years: DataFrame, raw_files: DataFrame) -> DataFrame:
        """Store reports and problems for the counties in ``years``; return each county's status."""
        bad_years = years.where(~years_in_order(self.edition_years)).select("unit_id")
        files = materialize(
            dbase.parse_dbf_files(raw_files)
            .unionByName(
                bad_years.withColumn("status", F.lit(BAD_YEARS)),
                allowMissingColumns=True,
            )
            .withColumn("outcome", _county_status())
        )
        self.outputs["county_problems"].replace(
            _find_input_problems(files), covering=files
        )
        valid_files = files.where(F.col("outcome") == DONE)
        self._store(dbase.read_rats(valid_files), valid_files)
        return files.select("unit_id", F.col("outcome").alias("status")).distinct()

    def _store(self, records: DataFrame, counties: DataFrame) -> None:
        """Replace the reports of all ``counties``, including those with no ``records``."""
        reports = self.outputs["reports"]
        # Estimate the row count: differences and totals at most roughly double the matrix rows.
        n_rows = 2 * count_positions(records, self.legend.axis)
        with cached(
            reports.dealt(county_tables(records, self.legend), n_rows)
        ) as tables:
            rows = report_rows(tables, self.legend, self.outputs.measures)
            reports.replace(rows, counties, n_rows=n_rows)
        if self.workbook_name:
            workbooks = build_workbooks(
                reports.last_written(), self.legend, self.workbook_name
            )
            self.outputs.export("workbooks").replace(workbooks, covering=counties)


def _requested_years(resolved: DataFrame) -> DataFrame:
    return (
        resolved.where(F.col("status") == "ok").drop("request_id", "status").distinct()
    )


def _county_status() -> Column:
    """Return the most severe year or file error for the row's county, or ``DONE`` if it has none."""

    def any_in_county(condition: Column) -> Column:
        return F.bool_or(condition).over(Window.partitionBy("unit_id"))

    status = F.col("status")
    return (
        F.when(status == BAD_YEARS, BAD_YEARS)
        .when(any_in_county(status == dbase.MISSING), "missing_file")
        .when(any_in_county(status != dbase.OK), "bad_file")
        .otherwise(DONE)
    )


def _find_input_problems(files: DataFrame) -> DataFrame:
    """Find invalid years, unusable files, and valid files with no records (which give blank sheets)."""
    status = F.when(F.col("n_live") == 0, "no_records").otherwise(F.col("status"))
    file_statuses = files.select("unit_id", "file_path", status.alias("status"))
    return file_statuses.where(F.col("status") != dbase.OK)


def county_qa_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
) -> DataFrame:
    """Store the five-sheet report of every requested county, from the restored input folders.

    Only the files of those counties are restored, and they are removed again afterwards.
    """
    inputs = Inputs(spark, data_dir)
    review = Review(inputs.legend, Outputs(spark, out_dir, measures))
    resolved = materialize(resolve_requested_units(spark, data_dir))
    archive = ArchivedFiles(inputs["rat_files"]).only(review.requested_files(resolved))
    with archive.unpacked() as folders:
        return review.run_requests(resolved, folders).drop("finding")


def multi_edition_review(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = OPEN_REVIEW_MEASURES,
    folders: Mapping[str, str] | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Review every delivered edition and period, and store the sheets with their findings marked.

    ``folders`` maps each edition to an input folder to use instead of the archive.
    ``years`` limits the review to periods that both start and end in one of those years.
    Unreadable files are listed in the ``rejected_files`` table.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir, measures)
    if folders is None:
        audit = load_archive(inputs["rat_files"], outputs)
    else:
        audit = load_rat_files(InputFolders(spark, folders).read(RAT_SUFFIX), outputs)
    return Review(inputs.legend, outputs).run_loaded(audit, years)


def county_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
) -> DataFrame:
    """Build each county's report from its tile rows and export a workbook with colour-coded flags.

    Each workbook is written to ``<out_dir>/counties/<county>/<county>_change_qa.xlsx``.
    """
    inputs = Inputs(spark, data_dir)
    with cached(inputs.county_tables()) as tables:
        workbooks = build_workbooks(
            report_rows(tables, inputs.legend, measures), inputs.legend
        )
        listing = (
            Outputs(spark, out_dir, measures).export("workbooks").replace(workbooks)
        )
    return listing.select("unit_id", F.col("name").alias("file"), "sheets")


def resume_qa_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Measures = Measures(),
    batches: int = 2,
) -> DataFrame:
    """Review every county in ``mapped_years`` over two runs, and return the run record.

    The first run stops halfway. The second resumes using only the state in the output folder.
    """
    inputs = Inputs(spark, data_dir)
    archive = ArchivedFiles(inputs["rat_files"])
    years = inputs["mapped_years"]
    review = Review(inputs.legend, Outputs(spark, out_dir, measures))
    review.run_in_batches(years, archive, batches, limit=max(1, batches // 2))
    return review.run_in_batches(years, archive, batches)
