"""Command-line interface. See ``python -m covershift --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from covershift.operators.legend import ClassAxis
from covershift.plans import (
    corrections,
    findings,
    imagery,
    intake,
    integrity,
    learning,
    matrices,
    review,
    stages,
    statistics,
    stored_sheets,
)
from covershift.plans.folder_review import FolderReview
from covershift.plans.inputs import Inputs
from covershift.plans.outputs import TABLES, Outputs
from covershift.session import start_session
from covershift.settings import SHARED_CODE_MODES, Measures, Settings
from covershift.streaming import backfills

_JOB_MODULES = (
    review,
    matrices,
    intake,
    corrections,
    findings,
    integrity,
    statistics,
    imagery,
    learning,
    backfills,
    stages,
)
_MAX_PREVIEW_ROWS = 50
_SETTINGS_HELP = "TOML file that names the folders and lookups"
_YEARS_HELP = "only the periods between two of these years"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions, whose first parameters are ``spark`` and ``data_dir``, by name."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def _print_preview(title: str, df: DataFrame) -> int:
    row_count = df.count()
    print(f"{title}: {row_count}")
    if row_count:
        df.show(_MAX_PREVIEW_ROWS, truncate=False)
    return row_count


def _get_measure_overrides(options: argparse.Namespace) -> dict:
    overrides = {
        field.name: getattr(options, field.name, None) for field in fields(Measures)
    }
    return {name: value for name, value in overrides.items() if value is not None}


def _build_folder_review(
    spark: SparkSession, options: argparse.Namespace
) -> FolderReview:
    measures = replace(options.settings.measures, **_get_measure_overrides(options))
    return FolderReview(spark, replace(options.settings, measures=measures))


def _build_job_kwargs(options: argparse.Namespace) -> dict:
    """Build job kwargs from CLI options, raising ``ValueError`` for any the job does not accept."""
    parameters = inspect.signature(discover_jobs()[options.job]).parameters
    option_values = {
        "measures": _get_measure_overrides(options),
        "editions": options.editions,
        "folders": dict(options.folder),
        "years": options.years,
    }
    kwargs = {name: value for name, value in option_values.items() if value}
    if unsupported := kwargs.keys() - parameters.keys():
        raise ValueError(
            f"{options.job} takes no {' and no '.join(sorted(unsupported))}"
        )
    if "measures" in kwargs:
        kwargs["measures"] = replace(
            parameters["measures"].default, **kwargs["measures"]
        )
    return kwargs | ({"out_dir": options.out} if "out_dir" in parameters else {})


def _review(spark: SparkSession, options: argparse.Namespace) -> int:
    runner = _build_folder_review(spark, options)
    workbooks_df = runner.review(options.counties, options.county_file, options.column)
    for table in ("request_problems", "county_problems"):
        _print_preview(
            f"Rows in {runner.outputs[table].path}", runner.outputs[table].read()
        )
    return 0 if _print_preview("Workbooks written", workbooks_df) else 1


def _review_all(spark: SparkSession, options: argparse.Namespace) -> int:
    runner = _build_folder_review(spark, options)
    runner.review_all(options.batches, options.retry_failed).groupBy(
        "status"
    ).count().show()
    return 0


def _review_delivered(spark: SparkSession, options: argparse.Namespace) -> int:
    runner = _build_folder_review(spark, options)
    workbooks_df = runner.review_delivered(options.years)
    _print_preview("Rejected files", runner.outputs["rejected_files"].last_written())
    return 0 if _print_preview("Workbooks written", workbooks_df) else 1


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    runner = _build_folder_review(spark, options)
    print(f"Records in {runner.outputs['rat_records'].path}: {runner.ingest().count()}")
    _print_preview("Rejected files", runner.outputs["rejected_files"].read())
    return 0


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(_MAX_PREVIEW_ROWS, truncate=False)
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    return _output_result(
        discover_jobs()[options.job](
            spark, options.tables, **_build_job_kwargs(options)
        ),
        options,
    )


def _load_class_axis(spark: SparkSession, options: argparse.Namespace) -> ClassAxis:
    if options.settings:
        return FolderReview(spark, options.settings).legend.axis
    return ClassAxis.of(Inputs(spark, options.tables)["cover_classes"])


def _load_sheets(spark: SparkSession, options: argparse.Namespace) -> int:
    sheets_df = stored_sheets.load_sheets(
        spark, options.folder, _load_class_axis(spark, options)
    )
    return _output_result(sheets_df, options)


def _compare(spark: SparkSession, options: argparse.Namespace) -> int:
    run_dirs = options.old, options.new
    diff_df = stored_sheets.compare_sheet_folders(
        spark, *run_dirs, _load_class_axis(spark, options), options.out
    )
    _print_preview("Positions that differ", diff_df)
    return 0


def _show(spark: SparkSession, options: argparse.Namespace) -> int:
    Outputs(spark, options.out)[options.table].read(options.county).show(
        options.rows, False
    )
    return 0


def _runs(spark: SparkSession, options: argparse.Namespace) -> int:
    runs_df = Outputs(spark, options.out)[options.table].runs()
    _print_preview("Runs", runs_df.drop("columns").orderBy("run", ascending=False))
    return 0


def _rewrite(spark: SparkSession, options: argparse.Namespace) -> int:
    table = Outputs(spark, options.out)[options.table]
    print(f"The runs of {table.path} before run={table.rewrite()} are no longer read")
    return 0


def _settings(path: str) -> Settings:
    try:
        return Settings.from_toml(path)
    except (OSError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from None


def _add_measure_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("measures")
    group.add_argument(
        "--pixel-area-m2", type=float, help="the ground that one pixel covers"
    )
    group.add_argument(
        "--shared-codes", choices=SHARED_CODE_MODES, help="for codes of one pair"
    )
    group.add_argument(
        "--min-share", type=float, help="of the area, for an unlikely transition"
    )
    group.add_argument(
        "--min-ratio", type=float, help="of all change, for an edition difference"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "covershift", description="Check land-cover change maps."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    review_parser = commands.add_parser(
        "review", help="write the reports and workbooks of some counties"
    )
    review_parser.add_argument("settings", type=_settings, help=_SETTINGS_HELP)
    review_parser.add_argument("--counties", help="county ids, separated by commas")
    review_parser.add_argument(
        "--county-file", help="CSV file that lists counties; needs --column"
    )
    review_parser.add_argument(
        "--column", help="the column of that file that holds the ids"
    )
    review_parser.set_defaults(action=_review)

    review_all_parser = commands.add_parser(
        "review-all", help="review every county, resuming after a stop"
    )
    review_all_parser.add_argument("settings", type=_settings, help=_SETTINGS_HELP)
    review_all_parser.add_argument(
        "--batches", type=int, default=8, help="how often to record progress"
    )
    review_all_parser.add_argument(
        "--retry-failed", action="store_true", help="reopen the failed counties"
    )
    review_all_parser.set_defaults(action=_review_all)

    delivered_parser = commands.add_parser(
        "review-delivered", help="review whatever lies in the folders"
    )
    delivered_parser.add_argument("settings", type=_settings, help=_SETTINGS_HELP)
    delivered_parser.add_argument("--years", type=int, nargs="+", help=_YEARS_HELP)
    delivered_parser.set_defaults(action=_review_delivered)

    ingest_parser = commands.add_parser(
        "ingest", help="load all attribute tables into one typed table"
    )
    ingest_parser.add_argument("settings", type=_settings, help=_SETTINGS_HELP)
    ingest_parser.set_defaults(action=_ingest)

    commands.add_parser("jobs", help="list the jobs that run on a folder of tables")

    run_parser = commands.add_parser("run", help="run one of those jobs")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    run_parser.add_argument(
        "--out", help="folder for the tables that the job keeps up to date"
    )
    run_parser.add_argument(
        "--save", help="new folder for the result, in place of a preview"
    )
    run_parser.add_argument(
        "--editions", nargs=2, metavar=("NEW", "OLD"), help="the two to compare"
    )
    run_parser.add_argument("--years", type=int, nargs="+", help=_YEARS_HELP)
    run_parser.add_argument(
        "--folder",
        nargs=2,
        action="append",
        default=[],
        metavar=("EDITION", "PATH"),
        help="read this edition's files from a folder; may be repeated",
    )
    run_parser.set_defaults(action=_run)
    for subparser in (review_parser, review_all_parser, delivered_parser, run_parser):
        _add_measure_arguments(subparser)

    show_parser = commands.add_parser("show", help="print rows of a stored table")
    show_parser.add_argument("table", choices=TABLES, metavar="table")
    show_parser.add_argument("--out", required=True, help="the output folder")
    show_parser.add_argument("--county", help="only this county")
    show_parser.add_argument("--rows", type=int, default=_MAX_PREVIEW_ROWS)
    show_parser.set_defaults(action=_show)

    for name, action, help_text in (
        ("runs", _runs, "list the runs that wrote a stored table, with their measures"),
        ("rewrite", _rewrite, "store a table's current rows as one run"),
    ):
        subparser = commands.add_parser(name, help=help_text)
        subparser.add_argument("table", choices=TABLES, metavar="table")
        subparser.add_argument("--out", required=True, help="the output folder")
        subparser.set_defaults(action=action)

    load_parser = commands.add_parser(
        "load-sheets", help="read exported matrix sheets as long rows"
    )
    load_parser.add_argument("folder", help="folder of sheets")
    load_parser.add_argument(
        "--save", help="new folder for the rows, in place of a preview"
    )
    load_parser.set_defaults(action=_load_sheets)

    compare_parser = commands.add_parser(
        "compare", help="show what moved between two runs' sheets"
    )
    compare_parser.add_argument("old", help="folder of the earlier run's sheets")
    compare_parser.add_argument("new", help="folder of the later run's sheets")
    compare_parser.add_argument(
        "--out", required=True, help="folder for the differences, outside both"
    )
    compare_parser.set_defaults(action=_compare)
    for subparser in (load_parser, compare_parser):
        class_source = subparser.add_mutually_exclusive_group(required=True)
        class_source.add_argument(
            "--tables", help="folder whose table cover_classes lists the classes"
        )
        class_source.add_argument("--settings", type=_settings, help=_SETTINGS_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if options.command == "review":
        if not options.counties and not (options.county_file and options.column):
            parser.error(
                "review needs --counties, or --county-file together with --column"
            )
    try:
        Measures(**_get_measure_overrides(options))
        if options.command == "run":
            _build_job_kwargs(options)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("covershift").setLevel(logging.INFO)
    return options.action(start_session(), options)
