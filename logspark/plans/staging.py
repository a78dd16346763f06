"""Staging intermediate results as Parquet in the session's shared checkpoint folder.

A staged frame cuts lineage (a later write never re-runs the decode, and an
overwrite never reads the files it replaces) and survives the loss of any
executor, since it lives in shared storage.  Columnar Parquet is far smaller
than an RDD checkpoint of the same rows.  Each stage folder is created by
this process under a fresh name and removed again when the stage closes.  After an error it stays, and the error names it.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows that a task sorts in memory, on average.
TASK_ROWS = 200_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return d


class Stage:
    """``with Stage(spark, "batch") as st: staged = st.put(df)``; the folder goes away on exit."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = f"{checkpoint_dir(spark).rstrip('/')}/logspark-{name}-{uuid.uuid4().hex}"
        self._written = False

    def put(self, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(self.path)
        self._written = True
        return self.spark.read.parquet(self.path)

    def __enter__(self) -> "Stage":
        return self

    def __exit__(self, kind, error, trace) -> None:
        if error is not None and self._written:
            error.add_note(f"the staged rows remain in {self.path}")
        elif self._written:
            jvm = self.spark.sparkContext._jvm
            p = jvm.org.apache.hadoop.fs.Path(self.path)
            p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks share so many rows."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def deal_evenly(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deal rows by ``keys`` into tasks of equally many rows, before they are written by partition.

    Such a write sorts a task's rows in memory.  Spark's own rebalancing goes
    by compressed bytes, which many more rows fit into if they resemble each
    other, and a hash puts many keys into some tasks.  So the keys are lined
    up, each as long as it has rows, and the line is cut into equal pieces.
    """
    key, count, start = "_dealt_key", "_dealt_count", "_dealt_start"
    # One row per partition of the output.
    counts = df.groupBy(F.xxhash64(*keys).alias(key)).agg(F.count("*").alias(count)).checkpoint()
    rows = counts.agg(F.sum(count)).first()[0] or 0
    tasks = tasks_for(df.sparkSession, rows)
    line = counts.withColumn(start, F.sum(count).over(Window.orderBy(key)) - F.col(count))
    place = F.col(start) + F.pmod(F.xxhash64(*df.columns), F.col(count))
    task = F.coalesce(F.floor(place / max(1, -(-rows // tasks))), F.lit(0)).cast("int")
    return df.withColumn(key, F.xxhash64(*keys)).join(F.broadcast(line), key, "left").repartitionById(
        tasks, task).select(*df.columns)
