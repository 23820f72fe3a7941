"""Read and write the compacted store: bars as JSON Lines, partitioned by day into ``yyyy/MM/dd`` folders."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    regexp_extract,
    replace,
    right,
    substring_index,
    unhex,
    when,
)

from candlemill.functions.json_records import RecordFormat, with_object_fields
from candlemill.schemas import STORED_RECORD
from candlemill.sources.filesystem import FileSystem, glob_literal, create_empty_df

COMPACTED_FILE = "part-00000.json"

# Restored lines are not in the lake, so compaction preserves their file in a hidden subfolder of the day folder.
RESTORED_FILE = "restored.json"
_KEPT = "_restored"

# Empty marker folder for a day whose file contains bars that have been removed from the lake.
_RETIRED = "_retired"

# Folder names that don't match yyyy/MM/dd are hex-encoded after this prefix to prevent path traversal.
_MISFILED = "misfiled/by_name/x"

_RENAME_THREADS = 16


def read_day_lines(spark: SparkSession, store: str) -> DataFrame:
    """Read all non-blank lines in the store as ``folder`` and ``line_text``."""
    if not FileSystem(spark, store).exists(store):
        return create_empty_df(spark, "folder string, line_text string")
    lines = spark.read.text(store, lineSep="\n", recursiveFileLookup=True).select(
        _input_folder_path().alias("path"), "value"
    )
    folder_lines = lines.select(
        _path_to_folder(col("path")).alias("folder"), col("value").alias("line_text")
    )
    return folder_lines.where(isnotnull("folder") & col("line_text").rlike(r"(?U)\S"))


def read_day_records(
    spark: SparkSession, store: str, record_format: RecordFormat = STORED_RECORD
) -> DataFrame:
    """Parse stored lines into ``folder``, ``readable`` and the format's columns. Malformed lines yield null fields."""
    return with_object_fields(
        read_day_lines(spark, store), col("line_text"), record_format
    ).drop("line_text")


def read_restored_lines(
    spark: SparkSession, store: str, folders: Sequence[str]
) -> DataFrame:
    """Read the given days' restored lines as ``folder`` and ``line_text``, including days compacted since."""
    files, paths = FileSystem(spark, store), []
    for folder in folders:
        candidate_paths = (
            f"{store}/{folder}/{RESTORED_FILE}",
            f"{store}/{folder}/{_KEPT}/{RESTORED_FILE}",
        )
        paths += list(filter(files.exists, candidate_paths))[:1]
    if not paths:
        return create_empty_df(spark, "folder string, line_text string")
    folder = regexp_extract("_metadata.file_path", f"(..../../..)(/{_KEPT})?/[^/]+$", 1)
    return spark.read.text(paths, lineSep="\n").select(
        folder.alias("folder"), col("value").alias("line_text")
    )


def has_restored_days(spark: SparkSession, store: str) -> bool:
    files = FileSystem(spark, store)
    return files.exists(store) and bool(
        files.matching(store, f"????/??/??/{{{RESTORED_FILE},{_KEPT}}}")
    )


def extract_lake_sequence(line: Column) -> Column:
    """Extract a compacted line's source message ID, or null if the line did not come from a lake."""
    return regexp_extract(
        right(line, lit(40)), r'"Sequence":(-?[0-9]+)\}$', 1
    ).try_cast("bigint")


def read_compacted_lines(
    spark: SparkSession, store: str, folders: Iterable[str]
) -> DataFrame:
    """Read lines compacted from a lake into the given day folders as ``folder``, ``sequence`` and ``line_text``."""
    candidate_paths = (f"{store}/{folder}/{COMPACTED_FILE}" for folder in folders)
    paths = list(
        map(glob_literal, filter(FileSystem(spark, store).exists, candidate_paths))
    )
    if not paths:
        return create_empty_df(
            spark, "folder string, sequence bigint, line_text string"
        )
    lines = spark.read.text(paths, lineSep="\n").select(
        _input_folder_path(), extract_lake_sequence(col("value")), "value"
    )
    return lines.toDF("folder", "sequence", "line_text").where(isnotnull("sequence"))


def mark_retired(spark: SparkSession, store: str, folders: Iterable[str]) -> None:
    """Mark the given days as retired, meaning they can no longer be rebuilt from the lake alone."""
    files = FileSystem(spark, store)
    for folder in folders:
        files.make_folder(f"{store}/{folder}/{_RETIRED}")


def list_retired_folders(spark: SparkSession, store: str) -> set[str]:
    markers = FileSystem(spark, store).matching(store, f"????/??/??/{_RETIRED}")
    return {"/".join(marker.split("/")[-4:-1]) for marker in markers}


def write_day_lines(
    lines: DataFrame, store: str, name: str = COMPACTED_FILE
) -> list[str]:
    """Write one file per folder in ``lines`` and return the folders written. Other folders are left unchanged.

    ``lines`` has the columns ``folder``, ``sequence`` and ``line_text``. One Spark job writes all days to a staging
    folder, and they are published only once all are complete, so a failed job leaves the store unchanged. Large days
    are sorted and written by multiple tasks, and the resulting part files are concatenated.
    """
    spark = lines.sparkSession
    files = FileSystem(spark, store)
    rebalanced = lines.withColumn("path", _folder_to_path(col("folder"))).hint(
        "rebalance", "path"
    )
    sorted_lines = rebalanced.sortWithinPartitions("path", "sequence").select(
        "path", "line_text"
    )
    with files.staging_folder(store) as staging_dir, ThreadPoolExecutor(
        _RENAME_THREADS
    ) as pool:
        sorted_lines.write.mode("append").partitionBy("path").text(staging_dir)
        parts_by_path = defaultdict(list)
        for part_file in files.matching(staging_dir, "path=*/part-*"):
            parts_by_path[
                unquote(part_file.split("/")[-2].removeprefix("path="))
            ].append(part_file)
        merged_files = list(
            pool.map(partial(_join_parts, spark, files), parts_by_path.values())
        )
        list(
            pool.map(
                partial(_publish_day, files, store, name),
                parts_by_path.keys(),
                merged_files,
            )
        )
    return sorted(parts_by_path)


def _input_folder_path() -> Column:
    """Return the last three directory components of the input file's path."""
    return substring_index(substring_index("_metadata.file_path", "/", -4), "/", 3)


def _folder_to_path(folder: Column) -> Column:
    is_day = folder.rlike(r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z")
    return when(is_day, folder).otherwise(concat(lit(_MISFILED), F.hex(folder)))


def _path_to_folder(path: Column) -> Column:
    decoded_folder = unhex(replace(path, lit(_MISFILED))).cast("string")
    return when(path.like("____/__/__"), path).when(
        path.startswith(_MISFILED), decoded_folder
    )


def _join_parts(spark: SparkSession, files: FileSystem, parts: Sequence[str]) -> str:
    """Concatenate parts into one staged file and return its path. Without native concat, use a single Spark task."""
    if len(parts) == 1:
        return parts[0]
    folder = parts[0].rpartition("/")[0]
    if files.join_files(parts, f"{folder}/joined"):
        return f"{folder}/joined"
    spark.read.text(glob_literal(folder), lineSep="\n").coalesce(1).write.text(
        f"{folder}/_joined"
    )
    return files.matching(folder, "_joined/part-*")[0]


def _publish_day(
    files: FileSystem, store: str, name: str, path: str, new_file: str
) -> None:
    """Move ``new_file`` into its day folder, replacing a file of the same name in one rename and archiving the rest.

    A retired day's compacted file is never archived, since it holds the only copy of its bars.
    """
    folder = f"{store}/{path}"
    existing_names = files.names_in(folder) if files.exists(folder) else []
    if name != RESTORED_FILE and RESTORED_FILE in existing_names:
        files.make_folder(f"{folder}/{_KEPT}")
        files.overwrite(
            f"{folder}/{RESTORED_FILE}", f"{folder}/{_KEPT}/{RESTORED_FILE}"
        )
    if (
        name != COMPACTED_FILE
        and COMPACTED_FILE in existing_names
        and files.exists(f"{folder}/{_RETIRED}")
    ):
        existing_names.remove(COMPACTED_FILE)
    files.set_aside(
        store,
        [
            f"{folder}/{other}"
            for other in existing_names
            if other not in (name, RESTORED_FILE)
        ],
    )
    publish_file = files.overwrite if name in existing_names else files.move
    publish_file(new_file, f"{folder}/{name}")
