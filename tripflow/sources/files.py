"""Looking at, listing and renaming stored files, on any file system that Spark reads."""

from __future__ import annotations

from functools import lru_cache
from urllib.parse import urlparse

from pyspark import SparkContext
from pyspark.sql import SparkSession


class _Storage:
    """A file system of the cluster, looked up once: each look-up reads configuration files."""

    def __init__(self, context: SparkContext, path: str):
        self.hadoop, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
        self.system = self.hadoop.Path(path).getFileSystem(conf)
        self.renamer = self.hadoop.FileContext.getFileContext(self.system.getUri(), conf)
        self.no_options = context._gateway.new_array(getattr(self.hadoop, "Options$Rename"), 0)

    def path(self, path: str):
        return self.system.makeQualified(self.hadoop.Path(path))


@lru_cache(maxsize=8)
def _storage_at(context: SparkContext, root: str) -> _Storage:
    return _Storage(context, root)


def _storage(spark: SparkSession, path: str) -> _Storage:
    parsed = urlparse(path)
    return _storage_at(spark.sparkContext, f"{parsed.scheme}://{parsed.netloc}/" if parsed.scheme else "/")


def exists(spark: SparkSession, path: str) -> bool:
    storage = _storage(spark, path)
    return storage.system.exists(storage.path(path))


def complete(spark: SparkSession, path: str) -> bool:
    """Whether a job wrote the folder ``path`` to the end."""
    return exists(spark, f"{path}/_SUCCESS")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. One that is gone has been moved already; an existing target is an error."""
    storage = _storage(spark, source)
    start, end = storage.path(source), storage.path(target)
    if not storage.system.exists(start):
        return
    storage.system.mkdirs(end.getParent())
    if storage.system.getFileStatus(start).isDirectory():
        # Unlike a file system's own rename, this one never moves a folder into an existing one.
        storage.renamer.rename(start, end, storage.no_options)
    elif storage.system.exists(end) or not storage.system.rename(start, end):
        raise FileExistsError(f"{source} could not be renamed to {target}")


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths below ``folder``, relative to it, of all files that hold rows."""
    if not exists(spark, folder):
        return []
    storage = _storage(spark, folder)
    root = storage.path(folder).toString().rstrip("/") + "/"
    found, files = [], storage.system.listFiles(storage.path(folder), True)
    while files.hasNext():
        path = files.next().getPath()
        if not path.getName().startswith(("_", ".")):
            found.append(path.toString().removeprefix(root))
    return sorted(found)
