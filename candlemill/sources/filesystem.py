"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Archive folder for files that a job has replaced. Readers skip it, and it is safe to purge.
SUPERSEDED = "_superseded"


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._spark, self._gateway = spark, sc._gateway
        self._settings = sc._jsc.hadoopConfiguration()
        self._package = sc._jvm.org.apache.hadoop.fs
        self._path = self._package.Path
        self._files = self._path(location).getFileSystem(self._settings)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including scheme and host."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, excluding hidden entries that Spark's readers skip."""
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match a glob pattern."""
        statuses = self._files.globStatus(
            self._path(f"{glob_literal(folder)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in statuses or ())

    def read_lines(self, paths: Sequence[str]) -> DataFrame:
        """Read text files into a ``value`` column, including streaming commit logs that Spark's readers skip."""
        if not paths:
            return create_empty_df(self._spark, "value string")
        sc = self._spark.sparkContext
        java_session = self._spark._jsparkSession
        lines_rdd = sc._jsc.sc().textFile(",".join(map(glob_literal, paths)), 1)
        string_encoder = sc._jvm.org.apache.spark.sql.Encoders.STRING()
        return DataFrame(
            java_session.createDataset(lines_rdd, string_encoder).toDF(), self._spark
        )

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def join_files(self, parts: Sequence[str], target: str) -> bool:
        """Concatenate ``parts`` into the new file ``target`` using native concat. Return False if unsupported.

        Some file systems append to the target and others replace it; starting with an empty target handles both.
        """
        if not self._files.hasPathCapability(
            self._path(target), "fs.capability.paths.concat"
        ):
            return False
        sources = self._gateway.new_array(self._path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._path(part)
        self._files.create(self._path(target), False).close()
        self._files.concat(self._path(target), sources)
        return True

    def set_aside(self, root: str, paths: Iterable[str]) -> None:
        """Archive ``paths`` under ``SUPERSEDED``, hidden from readers, preserving their layout relative to ``root``."""
        archive_dir = f"{root}/{SUPERSEDED}/{uuid.uuid4().hex}"
        for path in paths:
            self.move(path, archive_dir + path.removeprefix(root))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. ``target`` must not already exist."""
        destination = self._path(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}.")

    def overwrite(self, source: str, target: str) -> None:
        """Replace the file ``target`` by renaming ``source``, atomically if the file system supports it."""
        rename_enum = self._package.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._package.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        file_context.rename(self._path(source), self._path(target), options)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new staging folder in ``parent``, hidden from readers, and delete it on exit."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)


def glob_literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*columns).where(lit(False))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist."""
    if not FileSystem(spark, path).exists(path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)
