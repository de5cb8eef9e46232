"""Load and compare the matrix sheets exported by earlier runs, without modifying them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covershift.functions.labels import is_matrix_sheet
from covershift.operators import sheets
from covershift.operators.legend import ClassAxis
from covershift.plans.outputs import Outputs
from covershift.sources.exports import to_safe_file_name
from covershift.sources.filesystem import SharedPath
from covershift.sources.folders import InputFolders
from covershift.sources.sheets import read_sheets


def _read_wide_sheets(spark: SparkSession, folder: str, axis: ClassAxis) -> DataFrame:
    """Read the CSV files under ``folder`` whose file name matches the matrix they contain.

    This excludes totals, notes, analysts' copies, and sheets emptied by a later export.
    """
    if not SharedPath(spark, folder).is_folder():
        raise FileNotFoundError(f"{folder} is not a folder of sheets")
    file_name = F.substring_index("file_path", "/", -1)
    is_sheet = (
        is_matrix_sheet(file_name) & file_name.endswith(".csv") & (F.col("size") > 0)
    )
    files = InputFolders(spark, {"sheets": folder}).read_where(is_sheet)
    path = F.concat(F.lit(folder), F.substr("file_path", F.lit(len("sheets/"))))
    rows = read_sheets(
        files.withColumn("file_path", path), sheets.sheet_schema(axis), "file_path"
    )
    return rows.where(
        file_name == F.concat(to_safe_file_name("sheet"), F.lit(".csv"))
    ).drop("file_path")


def load_sheets(spark: SparkSession, folder: str, axis: ClassAxis) -> DataFrame:
    """Load the sheets under ``folder`` as one row per raster and matrix position.

    Nothing is exported. Columns are matched by name, and a missing class column fails the read.
    """
    return sheets.unpivot_matrix(_read_wide_sheets(spark, folder, axis), axis)


def compare_sheet_folders(
    spark: SparkSession,
    old_dir: str,
    new_dir: str,
    axis: ClassAxis,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare two runs' sheets and write every position that differs to ``run_differences``.

    Only the sheet files are read, not their source rows. The table must be outside both folders.
    """
    table = Outputs(spark, out_dir)["run_differences"]
    for folder in (old_dir, new_dir):
        if f"{SharedPath(spark, table.path)}/".startswith(
            f"{SharedPath(spark, folder)}/"
        ):
            raise ValueError(f"The differences must not be stored inside {folder}")
    diffs = sheets.compare_sheets(
        *(_read_wide_sheets(spark, path, axis) for path in (old_dir, new_dir)), axis
    )
    return table.overwrite(diffs).read()
