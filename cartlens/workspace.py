"""Shared execution helpers: output folders and dense IDs.

Output of multi-table jobs goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), one fresh sub-folder per run, so a lost executor never takes
intermediate results with it and no machine-local folder is used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be named by ``spark.checkpoint.dir``; a local session
    without one gets a fresh temporary folder, since its executors share the machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlens-checkpoint-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; jobs write their tables under this shared folder")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, parent: str | None = None) -> str:
    """A fresh folder for one run of ``job``: under ``parent`` if given, else the checkpoint folder.

    Jobs overwrite only inside this folder, which no earlier run can have made.
    """
    if parent:
        return f"{parent.rstrip('/')}/{job}-{uuid.uuid4().hex}"
    return f"{checkpoint_root(spark)}/cartlens/{job}/{uuid.uuid4().hex}"


def dense_sequence(df: DataFrame, order_by: list[str], name: str, start: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the total order ``order_by`` without one task.

    Rows are range-partitioned on the order, sorted inside each partition and numbered
    there; the partition sizes (one number per partition) give each partition's offset.
    The ranged rows are checkpointed first so the numbering survives recomputation.
    ``order_by`` must be a total order for the numbers to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # One range per shuffle partition: the cluster sizes spark.sql.shuffle.partitions to its data.
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Range bounds are sampled from the input before it is shuffled; keeping the input
    # for both passes avoids computing it twice.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (
        source.repartitionByRange(n_parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_seq_part", F.spark_partition_id())
        .withColumn("_seq_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    source.unpersist()
    sizes = {r["_seq_part"]: r["n"] for r in
             ranged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(part, 0)
    offset_col: Column
    if offsets:
        offset_col = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                                  F.col("_seq_part") + 1)
    else:
        offset_col = F.lit(0).cast("bigint")
    local_index = F.col("_seq_mono") - F.shiftleft(F.col("_seq_part").cast("bigint"), 33)
    return ranged.withColumn(name, (offset_col + local_index + F.lit(start)).cast("bigint")) \
        .drop("_seq_part", "_seq_mono")


def increasing_ids(df: DataFrame, order_by: list[str], name: str, start: int = 1, ties: dict[str, Column] | None = None) -> DataFrame:
    """Give rows unique IDs from ``start`` that increase with the order ``order_by``; there are gaps between ranges.

    The number of a row's range and its position there make the ID, so the rows are neither kept nor counted first.
    Columns ``ties`` are added to the rows of a range and order those that are equal in ``order_by``.
    """
    ranges = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(ranges, *order_by).withColumns(ties or {})
    return ranged.sortWithinPartitions(*order_by, *(ties or {})).withColumn(name, F.monotonically_increasing_id() + start)
