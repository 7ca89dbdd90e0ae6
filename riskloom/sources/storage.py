"""Inspect files and folders on any Hadoop-compatible file system."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession

from riskloom.concurrency import map_concurrently

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")

# Glob patterns for every name that is neither hidden nor starts with "part-".
_NON_SPARK_FILE_GLOBS = (
    "[^p_.]*",
    "p[^a]*",
    "pa[^r]*",
    "par[^t]*",
    "part[^-]*",
    "{p,pa,par,part}",
)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def group_files_by_first_line(
    spark: SparkSession, path: str, charset: str
) -> dict[str, list[str]]:
    """Group the text files at or under ``path`` by their first non-empty line.

    Only the start of each file is read, which is much cheaper than a full scan. Empty files are skipped.
    """
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    codec_factory = hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )

    def read_first_line(file_path: str) -> str | None:
        file_system, hadoop_path = _get_filesystem_and_path(spark, file_path)
        stream = file_system.open(hadoop_path)
        try:
            if codec := codec_factory.getCodec(hadoop_path):
                stream = codec.createInputStream(stream)
            reader = java.io.BufferedReader(java.io.InputStreamReader(stream, charset))
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next(filter(None, lines), None)
        finally:
            stream.close()

    file_paths = sorted(
        map(unquote, spark.read.text(path, recursiveFileLookup=True).inputFiles())
    )
    groups = {}
    for file_path, line in zip(
        file_paths, map_concurrently(spark, read_first_line, file_paths), strict=True
    ):
        if line is not None:
            groups.setdefault(line, []).append(file_path)
    return groups


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is a file, or a folder with visible entries other than Spark part files.

    Spark's overwrite mode clears its target, so this prevents data loss from a mistyped path.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    non_spark_paths = (
        glob_paths(spark, path, pattern) for pattern in _NON_SPARK_FILE_GLOBS
    )
    if file_system.exists(hadoop_path) and (
        file_system.isFile(hadoop_path) or any(non_spark_paths)
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
