"""Small files and folders on the shared file system that the tables live on.

Only folders and files that this process made can be removed: ``own`` notes
each of them before it is written, and ``remove_own`` refuses anything else.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_made: set[str] = set()


def join_path(root: str, *parts: str) -> str:
    """Join path parts with exactly one slash between them."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target, hadoop


def exists(spark: SparkSession, path: str) -> bool:
    fs, target, _ = _file_system(spark, path)
    return fs.exists(target)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if there is no such folder."""
    fs, target, _ = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(target)) if fs.exists(target) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, target, _ = _file_system(spark, path)
    stream = fs.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Make a new small file that readers see whole or not at all; an existing one is an error."""
    fs, target, hadoop = _file_system(spark, path)
    draft = hadoop.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex[:8]}")
    own(path)
    stream = fs.create(draft, False)
    stream.write(text.encode())
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        _made.discard(path)
        fs.delete(draft, False)
        raise FileExistsError(f"{path} was written by another run")


def own(path: str) -> str:
    """Note that this process is about to make ``path``, a name not used before."""
    _made.add(path)
    return path


def remove_own(spark: SparkSession, path: str) -> bool:
    """Remove a file or folder made by this process; False, and nothing removed, for any other."""
    if path not in _made and not any(path.startswith(f"{made}/") for made in _made):
        return False
    fs, target, _ = _file_system(spark, path)
    fs.delete(target, True)
    return True
