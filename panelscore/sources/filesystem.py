"""File and directory operations that Spark's readers and writers lack, for any Hadoop file system."""

from __future__ import annotations

import re
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which would treat a name like ``a[1].csv`` as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, f"{folder}/.{name}.draft")
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's non-hidden entry names, sorted, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes of a file or a directory's first data file; empty if there is none."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    root = absolute_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        status = files.next()
        segments = status.getPath().toUri().getPath().removeprefix(root).split("/")
        if status.getLen() and not any(map(_is_hidden, segments)):
            with closing(fs.open(status.getPath())) as stream:
                return bytes(stream.readNBytes(count))
    return b""


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))
