"""Session helpers: a tuned session for command-line use, shared work folders and lineage cuts.

Jobs never create their own session; callers pass one in. Intermediate data goes to the folder
named by ``spark.checkpoint.dir``, which the driver and all executors must share.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "warehouse_ops",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution, skew-join splitting and UTC time.

    On a cluster ``master`` is left to spark-submit; ``shuffle_partitions`` should be
    sized so one partition holds roughly 128-256 MB of shuffled data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # broadcast only on measured sizes: no static estimate-based broadcasts,
               # adaptive execution converts a join once a side's shuffle output is small
               .config("spark.sql.autoBroadcastJoinThreshold", "-1")
               .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "64MB")
               # post-shuffle partitions are coalesced towards this size
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256MB")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data: ``spark.checkpoint.dir`` or the context's checkpoint folder.

    Without either, a session on one machine uses its warehouse folder. On a cluster that
    could be a folder of each executor's own, so it is refused.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder, for one run of one job."""
    return f"{shared_folder(spark)}/warehouse_ops_work/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialize ``df`` on shared storage and return a DataFrame reading it back.

    The copy is Parquet in a fresh work folder: it survives the loss of executors, and readers
    skip columns and row groups they don't need.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
