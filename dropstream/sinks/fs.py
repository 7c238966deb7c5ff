"""Small file-system helpers on the Hadoop FileSystem of the session, so they
work on HDFS, object stores and local disks alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def first_data_file(spark: SparkSession, path: str):
    """Some visible Parquet file under ``path`` (or ``path`` itself), or None.

    Walks the listing lazily and stops at the first file, so a table with
    many partitions is not listed in full.
    """
    fs, p, _ = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    root = fs.getFileStatus(p).getPath().toString()
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        rel = name[len(root):]
        if name.endswith(".parquet") and not any(
            part.startswith(("_", ".")) for part in rel.split("/") if part
        ):
            return name
    return None


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds at least one visible Parquet file, at any depth."""
    return first_data_file(spark, path) is not None


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, fetched in one piece: a call for each is slow with thousands."""
    fs, p, jvm = _fs_and_path(spark, path)
    root = fs.getFileStatus(p).getPath().toString()
    listed = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p)))
    # As "{root/a,root/b}"; names hold no slash, so the folder's path parts them without doubt.
    return f",{listed[1:-1]}".split(f",{root}/")[1:]


def count_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> int:
    """Visible data files under ``path``: hidden files and folders are skipped."""
    fs, p, _ = _fs_and_path(spark, path)
    if not fs.exists(p):
        return 0
    root = fs.getFileStatus(p).getPath().toString()
    n = 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        rel = name[len(root):]
        if name.endswith(suffix) and not any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            n += 1
    return n


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def glob_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a Hadoop glob pattern."""
    fs, p, _ = _fs_and_path(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else [s.getPath().toString() for s in found if s.isDirectory()]


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs_and_path(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest), replacing any earlier one."""
    fs, p, _ = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
