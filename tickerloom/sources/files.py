"""Hadoop FileSystem helpers that support local, HDFS and object storage paths."""

import posixpath
import re
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _glob_status(spark: SparkSession, directory: str, pattern: str):
    escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", directory)
    fs, hadoop_path = _resolve_hadoop_path(spark, posixpath.join(escaped_dir, pattern))
    return fs.globStatus(hadoop_path)


def find_last_match(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the path of the directory's last glob match in name order, or None if none match."""
    matches = _glob_status(spark, directory, pattern)
    return (
        posixpath.join(directory, matches[len(matches) - 1].getPath().getName())
        if matches
        else None
    )


def rename_part_files(spark: SparkSession, directory: str, file_name: str) -> None:
    """Rename the single part file in each partition directory to `file_name`."""
    fs, _ = _resolve_hadoop_path(spark, directory)
    for status in _glob_status(spark, directory, "*=*/part-*"):
        part_path = status.getPath()
        if not fs.rename(part_path, part_path.getParent().suffix(f"/{file_name}")):
            raise OSError(f"could not rename {part_path.toString()}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically by renaming a temp file. The target must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by someone else")


def create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    """Create a directory under `parent_dir` that is deleted when the application exits."""
    path = posixpath.join(parent_dir, f"tickerloom-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temp_dir(spark: SparkSession, path: str) -> None:
    """Immediately delete a directory created by `create_temp_dir`. Other paths are ignored."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
