"""Folder utilities for any file system Spark is configured for: local, HDFS or an object store."""

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    # Looking up the fully qualified name takes one JVM call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a folder. The path must exist."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def count_files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or below `path` and their total size in bytes."""
    file_system, hadoop_path = _resolve(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def content_version(spark: SparkSession, path: str) -> str:
    """Return the size and modification time of a file or folder, for change detection."""
    file_system, hadoop_path = _resolve(spark, path)
    size = file_system.getContentSummary(hadoop_path).getLength()
    return f"{size}-{file_system.getFileStatus(hadoop_path).getModificationTime()}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that `name` matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", name)


class FolderListing(Sequence[str]):
    """The sorted names in a folder that match a glob `pattern`; empty if the folder is missing.

    The listing stays in the JVM, and names are fetched lazily on access.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str) -> None:
        file_system, hadoop_path = _resolve(spark, f"{escape_glob(path)}/{pattern}")
        self._entries = file_system.globStatus(hadoop_path) or ()

    def __len__(self) -> int:
        return len(self._entries)

    def __getitem__(self, place: int) -> str:
        return self._entries[place].getPath().getName()

    def path(self, place: int) -> str:
        """Return the full path of the entry at index `place`."""
        return self._entries[place].getPath().toString()


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def new_staging_path(folder: str) -> str:
    """Return a unique staging path inside `folder` that is hidden from its readers."""
    return f"{folder}/_unfinished-{uuid.uuid4()}"


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder to `new_path`, which must not exist. Atomic on HDFS and local disks."""
    file_system, source = _resolve(spark, path)
    _, target = _resolve(spark, new_path)
    if file_system.exists(target):
        raise FileExistsError(f"another writer has made {new_path}")
    if not (
        file_system.mkdirs(target.getParent()) and file_system.rename(source, target)
    ):
        raise OSError(f"cannot rename {path} to {new_path}")


def shared_folder(spark: SparkSession) -> str:
    """Return a folder shared by all executors: the checkpoint folder, or one in the warehouse."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse.startswith("file:") and context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"{warehouse}/checkpoints"


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path in the shared folder."""
    return f"{shared_folder(spark)}/pricemill/{label}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A new, empty folder for intermediate data, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession) -> None:
        self.path = new_temp_path(spark, "scratch")
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
