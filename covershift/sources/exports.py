"""Export user-facing files to ``<root>/<county>/<name>``, where they can be found without Spark.

Files are not versioned: each export overwrites the county's previous files. A manifest table tracks
what was written, so other files in a county's directory, such as analyst notes, are left untouched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covershift.session import materialize
from covershift.sources.filesystem import SharedPath
from covershift.sources.folders import InputFolders, write_files
from covershift.sources.store import StoredTable

_MARKER_FILE_NAME = "README.txt"
_MARKER_FILE_TEXT = "Every export replaces its own files in these folders. Copy one before editing it.\n"
_MAX_NAME_LENGTH = 200


def to_safe_file_name(text: Column | str) -> Column:
    """Encode ``text`` as a unique, portable file name, keeping letters, digits, ``-`` and ``_``."""
    name = F.url_encode(text)
    for character in ".*":
        name = F.replace(name, F.lit(character), F.lit(f"%{ord(character):02X}"))
    shortened = F.concat(
        F.left(name, F.lit(_MAX_NAME_LENGTH // 2)), F.lit("~"), F.sha2(text, 256)
    )
    return F.when(F.length(name).between(1, _MAX_NAME_LENGTH), name).otherwise(
        shortened
    )


class Export:
    """Exported files of one type. Types can share a ``root``, each with its own manifest table."""

    def __init__(self, root: str, listing: StoredTable):
        self.root = root
        self._listing = listing

    def replace(
        self, files_df: DataFrame, covering: DataFrame | None = None
    ) -> DataFrame:
        """Write ``files_df`` (``unit_id``, ``name``, ``content``) and return its manifest rows.

        Each row includes the file's ``path``. Stale files from earlier exports are truncated so
        they are not mistaken for current ones. This applies to the counties in ``covering``, or by
        default to those in ``files_df``.
        """
        self._claim_root()
        output_df = files_df.withColumn(
            "file_path", F.concat_ws("/", to_safe_file_name("unit_id"), "name")
        )
        path = F.concat(F.lit(f"{self.root}/"), "file_path")
        written_df = write_files(output_df, self.root).withColumn("path", path)
        if self._listing.exists():
            written_df = materialize(written_df)
            counties_df = (
                (written_df if covering is None else covering)
                .select("unit_id")
                .distinct()
            )
            previous_df = self._listing.read_buckets_of(counties_df).join(
                counties_df, "unit_id"
            )
            stale_df = previous_df.join(
                written_df, "file_path", "left_anti"
            ).withColumn("content", F.lit(""))
            write_files(stale_df, self.root).write.save(format="noop", mode="append")
        return self._listing.replace(written_df, covering).last_written()

    def read(self, unit_id: str | None = None) -> DataFrame:
        """Read ``file_path`` and ``content`` of the current files, optionally for one county."""
        path = F.concat(F.lit("export/"), "file_path").alias("file_path")
        folders = InputFolders(self._listing.spark, {"export": self.root})
        return folders.fetch(self._listing.read(unit_id).select(path)).drop(
            "unreadable"
        )

    def _claim_root(self) -> None:
        root = SharedPath(self._listing.spark, self.root)
        if not (root / _MARKER_FILE_NAME).exists():
            if any(not name.startswith(_MARKER_FILE_NAME) for name in root.names()):
                raise FileExistsError(
                    f"{self.root} holds files that no export has written"
                )
            (root / _MARKER_FILE_NAME).create_text(_MARKER_FILE_TEXT)
