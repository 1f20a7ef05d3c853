"""File-system steps of the sinks, through Hadoop's FileSystem API.

Going through the Hadoop API (rather than ``os``) makes the same code work
on HDFS, object stores and local disks, on the driver of any cluster.
The changes made are: creating new folders, an atomic rename of a finished
file into place, and removal of folders that the same run created.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def _fs(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(_conf(spark))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    return bool(_fs(spark, path).exists(_path(spark, path)))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if missing."""
    _fs(spark, path).mkdirs(_path(spark, path))


def data_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files directly inside ``folder`` (names not starting with ``_`` or ``.``)."""
    fs = _fs(spark, folder)
    found = []
    for status in fs.listStatus(_path(spark, folder)):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            found.append(status.getPath().toString())
    return sorted(found)


def sub_folders(spark: SparkSession, folder: str) -> list[str]:
    """Folders directly inside ``folder``, in order of name (none if it does not exist)."""
    if not exists(spark, folder):
        return []
    found = _fs(spark, folder).listStatus(_path(spark, folder))
    return sorted(status.getPath().toString() for status in found if status.isDirectory())


def rename_into_place(spark: SparkSession, source: str, target: str, replace: bool = False) -> None:
    """Atomically rename ``source`` to ``target``.

    With ``replace`` an existing file at ``target`` is replaced in the same
    atomic step; otherwise an existing target is an error.
    """
    jvm = _jvm(spark)
    src = _path(spark, source)
    dst = _path(spark, target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), _conf(spark))
    rename_options = jvm.org.apache.hadoop.fs.Options.Rename
    chosen = spark.sparkContext._gateway.new_array(rename_options, 1)
    chosen[0] = rename_options.OVERWRITE if replace else rename_options.NONE
    context.rename(src, dst, chosen)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run created (never a caller's path)."""
    _fs(spark, folder).delete(_path(spark, folder), True)


def parent(path: str) -> str:
    """The folder that holds ``path``."""
    return path.rstrip("/").rsplit("/", 1)[0]


def base_name(path: str) -> str:
    """The last component of ``path``."""
    return path.rstrip("/").rsplit("/", 1)[-1]
