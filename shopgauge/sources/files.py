"""Hadoop FileSystem helpers that work with any storage Spark can read."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.isDirectory(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """List a directory's entry names non-recursively, or return an empty list if it is missing."""
    fs, hadoop_path = locate(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [status.getPath().getName() for status in statuses]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so readers that expand globs match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves consistently across nodes and libraries."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
