"""The data lake layers upstream of the staging tables."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, split

from tillhouse.contracts import TableContract
from tillhouse.functions.lineage import BATCH_SUFFIX_PATTERN, extract_batch_id
from tillhouse.sources.csv_folders import read_written_csv
from tillhouse.sources.folders import Folders, escape_glob, get_basename


@dataclass(frozen=True)
class Lake:
    """Paths of the data lake's drop (landing), raw, cleaned and archive folders.

    Files are archived by renaming, so ``drop_archive`` must be on the same file system as
    ``drop``, and ``archive`` on the same one as ``raw`` and ``cleaned``. ``progress`` holds a marker
    for each completed stage of a daily run, and for each batch that a load has started reading.
    """

    drop: str
    drop_archive: str
    raw: str
    cleaned: str
    archive: str
    progress: str

    def __post_init__(self) -> None:
        for folder in (self.drop_archive, self.cleaned, self.archive):
            _require_outside_input_folders(folder, self.drop)
            _require_outside_input_folders(folder, self.raw)
        _require_outside_input_folders(self.raw, self.drop)
        _require_outside_input_folders(self.drop, self.raw)

    @classmethod
    def under(cls, root: str, drop: str | None = None) -> "Lake":
        """Build the default layout under ``root``. A custom ``drop`` gets a sibling archive folder."""
        root = str(root).rstrip("/")
        return cls(
            drop=drop or f"{root}/drop",
            drop_archive=(
                f"{drop.rstrip('/')}_archive" if drop else f"{root}/archive/drop"
            ),
            raw=f"{root}/raw",
            cleaned=f"{root}/cleaned",
            archive=f"{root}/archive",
            progress=f"{root}/progress",
        )

    def seal(self, batch_id: str) -> str:
        """Return the path of a batch's seal marker.

        A sealed batch may already be in staging, so no more rows may be added to it.
        """
        return f"{self.progress}/sealed/{batch_id}"


def _require_outside_input_folders(folder: str, input_folder: str) -> None:
    """Raise if ``folder`` is inside ``input_folder``, where its files would be re-ingested."""
    if f"{folder.rstrip('/')}/".startswith(f"{input_folder.rstrip('/')}/"):
        raise ValueError(f"{folder} must lie outside {input_folder}")


def list_batch_folders(
    spark: SparkSession, cleaned_path: str, contract: TableContract
) -> dict[str, str]:
    """Map a table's batch folder paths to their names, excluding batches still being written."""
    batch_name_regex = re.compile(re.escape(contract.prefix) + BATCH_SUFFIX_PATTERN)
    folders = Folders(spark)
    pattern = f"{escape_glob(contract.prefix)}_*"
    temp_paths = set(folders.glob(cleaned_path, f"{pattern}/_temporary"))
    return {
        path: get_basename(path)
        for path in folders.glob(cleaned_path, pattern)
        if batch_name_regex.fullmatch(get_basename(path))
        and f"{path}/_temporary" not in temp_paths
    }


def read_batches(
    spark: SparkSession,
    folders: list[str],
    contract: TableContract,
    file_format: str = "csv",
) -> DataFrame:
    """Read batch folders into one DataFrame, deriving ``batch_id`` from each row's folder name."""
    if file_format == "csv":
        df = read_written_csv(spark, contract.text_schema, *folders)
    else:
        df = spark.read.load([*map(escape_glob, folders)], format=file_format)
    folder_name = element_at(split("_metadata.file_path", "/"), -2)
    return df.select(
        *contract.columns,
        extract_batch_id(folder_name, contract.prefix).alias("batch_id"),
    )
