"""Utilities for paths and small text files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

_HADOOP_FS_PACKAGE = "org.apache.hadoop.fs"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths matching ``pattern`` in descending name order."""
    hadoop_path, fs = resolve_hadoop_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().toString()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 file without triggering a Spark job."""
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    stream_reader = spark._jvm.java.io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    with closing(spark._jvm.java.io.BufferedReader(stream_reader)) as reader:
        return reader.readLine() or ""


def write_line_atomic(spark: SparkSession, path: str, line: str) -> None:
    """Atomically overwrite a file with ``line`` so readers never see a partial write."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    hadoop_path, fs = resolve_hadoop_path(spark, staging_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(f"{line}\n".encode())
    replace_file(spark, staging_path, path)


def replace_file(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Rename ``source_path`` over ``target_path``, atomically if the file system supports it."""
    (source, fs), (target, _) = resolve_hadoop_path(
        spark, source_path
    ), resolve_hadoop_path(spark, target_path)
    fs.mkdirs(target.getParent())
    rename_enum = getattr(spark._jvm, f"{_HADOOP_FS_PACKAGE}.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = getattr(spark._jvm, f"{_HADOOP_FS_PACKAGE}.FileContext")
    file_context.getFileContext(fs.getUri(), fs.getConf()).rename(
        source, target, options
    )


def copy(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Copy a file or directory through the driver. Suitable only for small amounts of data."""
    (source, source_fs), (target, target_fs) = resolve_hadoop_path(
        spark, source_path
    ), resolve_hadoop_path(spark, target_path)
    file_util = getattr(spark._jvm, f"{_HADOOP_FS_PACKAGE}.FileUtil")
    file_util.copy(source_fs, source, target_fs, target, False, source_fs.getConf())


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``Path`` and ``FileSystem`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, f"{_HADOOP_FS_PACKAGE}.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
