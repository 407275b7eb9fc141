"""File system helpers built on the Hadoop FileSystem API, so that any Spark URI works."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def resolve_fs_path(spark: SparkSession, uri: str):
    """Return the Hadoop file system and fully qualified path for ``uri``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(path)


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    fs, path = resolve_fs_path(spark, uri)
    return fs.exists(path)


def has_part_files(spark: SparkSession, uri: str) -> bool:
    """Return whether the directory ``uri`` directly contains any part files."""
    fs, pattern = resolve_fs_path(spark, f"{uri}/part-*")
    return bool(fs.globStatus(pattern))


def copy_file(spark: SparkSession, src_uri: str, dst_uri: str) -> str:
    """Copy a file and return the qualified URI of the copy."""
    (src_fs, src_path), (dst_fs, dst_path) = resolve_fs_path(
        spark, src_uri
    ), resolve_fs_path(spark, dst_uri)
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(src_fs, src_path, dst_fs, dst_path, False, src_fs.getConf())
    return dst_path.toString()


def make_folder(spark: SparkSession, uri: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = resolve_fs_path(spark, uri)
    fs.mkdirs(path)


def make_folders(spark: SparkSession, root: str, relative_paths: Iterable[str]) -> bool:
    """Create directories under ``root`` concurrently and return whether all of them are new."""
    fs, base_path = resolve_fs_path(spark, root)
    base_uri = base_path.toString()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path

    def create_if_missing(relative_path: str) -> bool:
        path = hadoop_path(f"{base_uri}/{relative_path}")
        return not fs.exists(path) and fs.mkdirs(path)

    with ThreadPoolExecutor() as pool:
        return all(list(pool.map(create_if_missing, relative_paths)))


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, path = resolve_fs_path(spark, uri)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marker(spark: SparkSession, uri: str, value: int) -> None:
    """Write a marker file containing a single 64-bit integer."""
    fs, path = resolve_fs_path(spark, uri)
    stream = fs.create(path, True)
    try:
        stream.writeLong(value)
    finally:
        stream.close()


def read_marker(spark: SparkSession, uri: str) -> int | None:
    """Return the integer in a marker file, or None if the file is missing or partially written."""
    fs, path = resolve_fs_path(spark, uri)
    if not fs.exists(path) or fs.getFileStatus(path).getLen() < 8:
        return None
    stream = fs.open(path)
    try:
        return stream.readLong()
    finally:
        stream.close()
