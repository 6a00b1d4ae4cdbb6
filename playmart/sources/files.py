"""Hadoop FileSystem helpers that use the Spark session's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find_file(spark: SparkSession, path: str) -> str | None:
    """Return the fully qualified path if ``path`` is an existing file, otherwise None."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString() if fs.isFile(hadoop_path) else None


def list_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map relative paths to full paths for all files under ``folder``, including empty files.

    Uses Spark's parallel file listing, which skips hidden files (see ``is_hidden``).
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return {}
    scan = spark.read.load(escape_glob(folder), "binaryFile", recursiveFileLookup=True)
    # ``DataFrame.inputFiles`` would make one JVM round trip per file.
    uris = _string_utils(spark).join("\n", scan._jdf.inputFiles()).split("\n")
    paths = (unquote(re.sub(r"^(\w+):///", r"\1:/", uri)) for uri in uris if uri)
    prefix = fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
    return {path.removeprefix(prefix): path for path in paths}


def is_hidden(name: str) -> bool:
    """Return whether Spark's file listing may skip a file with this name."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def to_java_list(spark: SparkSession, paths: Sequence[str]) -> Sequence[str]:
    """Convert one or more paths to a Java list, saving readers a JVM round trip per path."""
    return _string_utils(spark).getStringCollection("\0".join(paths), "\0")


def glob(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths matching a Hadoop glob pattern, fetched lazily from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Return each directory entry's modification time in epoch seconds, by the storage clock."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in fs.listStatus(hadoop_path)
    }


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty file, creating any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory within one file system. ``target`` must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Cannot move {path} to {target}")


@contextmanager
def temporary_path(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique path under ``folder`` and delete it recursively on exit."""
    path = f"{folder}/{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def _string_utils(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.util.StringUtils")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
