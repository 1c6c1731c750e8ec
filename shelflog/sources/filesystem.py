"""Hadoop FileSystem helpers that work on any file system Spark can read."""

from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileVersion(NamedTuple):
    """One version of a file. Rewriting the file changes its size or modification time."""

    path: str
    size: int
    modified: int

    @property
    def is_in_partition(self) -> bool:
        """Whether the file's parent folder is a Hive-style ``column=value`` partition."""
        return "=" in self.path.split("/")[-2]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_data_files(spark: SparkSession, path: str) -> list[FileVersion]:
    """Recursively list the files at or under a path, excluding hidden files that Spark skips."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    files = []
    statuses = list(fs.listStatus(hadoop_path))
    while statuses:
        status = statuses.pop()
        full_path = status.getPath().toString()
        name = full_path.rpartition("/")[2]
        if (
            name[0] == "."
            or (name[0] == "_" and "=" not in name)
            or name.endswith("._COPYING_")
        ):
            continue
        if status.isDirectory():
            statuses.extend(fs.listStatus(status.getPath()))
        else:
            files.append(
                FileVersion(full_path, status.getLen(), status.getModificationTime())
            )
    return sorted(files)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, temp_path := f"{path}.partial")
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target path must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. The path must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def release_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by `make_temporary_folder` early. No-op for any other path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder, which the caller must have named and created in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
