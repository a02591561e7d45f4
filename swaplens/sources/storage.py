"""Table folders that survive a stop at any step, through Hadoop's file systems.

A table folder holds numbered versions. A version counts only once its completion file
exists, and that file is written last. Readers take the newest complete version, so a write
that stops half-way changes nothing and can simply be repeated. Older versions stay until
someone removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

# Marker file a table folder gets when this library creates it; a folder
# without it is never replaced.
OWNED_MARKER = "_swaplens_table"
COMPLETE = "_complete"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def claim(spark: SparkSession, path: str) -> None:
    """Allow replacing ``path`` only if it is absent or a table this library made."""
    if exists(spark, path) and not exists(spark, f"{path.rstrip('/')}/{OWNED_MARKER}"):
        raise ValueError(f"refusing to replace {path}: it was not created by swaplens")


def mark(spark: SparkSession, path: str) -> None:
    """Record that the table folder at ``path`` was created by this library."""
    fs, hpath = _fs_path(spark, f"{path.rstrip('/')}/{OWNED_MARKER}")
    fs.create(hpath, True).close()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder at ``path``; none if it is absent."""
    fs, hpath = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all version folders, oldest first."""
    return sorted(n for n in children(spark, path) if n.startswith("v") and n[1:].isdigit())


def current(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version, or None."""
    root = path.rstrip("/")
    return next((f"{root}/{name}" for name in reversed(_versions(spark, root))
                 if exists(spark, f"{root}/{name}/{COMPLETE}")), None)


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version folder and make it the current one."""
    claim(spark, path)
    mark(spark, path)  # before the data, so that a stopped first write can be repeated
    versions = _versions(spark, path)
    number = int(versions[-1][1:]) + 1 if versions else 1
    folder = f"{path.rstrip('/')}/v{number:08d}"
    write(folder)
    fs, done = _fs_path(spark, f"{folder}/{COMPLETE}")
    fs.create(done, True).close()
    return folder


def open_table(spark: SparkSession, path: str) -> str:
    """Folder of the current version; a table that is absent starts with an empty one."""
    return current(spark, path) or publish(spark, path, lambda folder: None)


def published(spark: SparkSession, path: str) -> str:
    """Folder of the current version; an error if nothing was published at ``path``."""
    folder = current(spark, path)
    if folder is None:
        raise ValueError(f"no complete table at {path}")
    return folder
