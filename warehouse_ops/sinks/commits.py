"""Numbered result folders with a completion marker, for jobs that resume after a stop.

A job writes one folder per commit; the ``_SUCCESS`` file that Spark's writer leaves last makes
it count. Readers see whole commits only, and repeating a commit replaces its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .paths import fs_path

PREFIX = "commit="


def commit_folder(root: str, number: int) -> str:
    return f"{root}/{PREFIX}{number:010d}"


def committed(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the finished commits under ``root``, ascending."""
    fs, path = fs_path(spark, root)
    if not fs.exists(path):
        return []
    return sorted(int(s.getPath().getName()[len(PREFIX):]) for s in fs.listStatus(path)
                  if s.getPath().getName().startswith(PREFIX) and fs.exists(s.getPath().suffix("/_SUCCESS")))


def read_commits(spark: SparkSession, root: str, numbers: list[int]) -> DataFrame | None:
    """The rows of several commits together, read by one scan; None without any."""
    paths = [commit_folder(root, n) for n in numbers]
    # the folder names would give a column of their own
    return spark.read.option("basePath", root).parquet(*paths).drop(PREFIX.rstrip("=")) if paths else None
