"""Intermediate tables on the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

from ..session import new_work_folder


def stored(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and return a DataFrame reading it.

    Later steps read the files, so a lost executor costs a re-read and never repeats the
    work above them. The columns keep their types and order (a partition column moves last).
    """
    path = new_work_folder(df.sparkSession, label)
    writer: DataFrameWriter = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(table: DataFrame, folder: str) -> None:
    """Delete one partition folder of a table that ``stored`` wrote in this run."""
    root = {path.rsplit("/" + folder + "/", 1)[0] for path in table.inputFiles() if f"/{folder}/" in path}
    for path in root:
        target = table.sparkSession._jvm.org.apache.hadoop.fs.Path(f"{path}/{folder}")
        target.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(target, True)
