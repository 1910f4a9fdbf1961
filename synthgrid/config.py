"""Session-level settings the library reads: where to checkpoint and where to write.

Both folders must be shared by every executor (HDFS, S3, ABFS, a cluster file
system).  Only a single-machine (``local``) session without a checkpoint
folder gets a scratch folder; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Optional session setting naming the folder under which jobs write their output
# tables when the caller passes no explicit path.
OUTPUT_DIR_CONF = "spark.synthgrid.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session (``spark.checkpoint.dir``)."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session may do without the setting; a cluster never does.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(posixpath.join(warehouse, "synthgrid-checkpoints"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
    )


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage: every later use reads the same rows, even if an
    executor is lost and a stage is recomputed.  Parquet keeps the data
    columnar (later scans read only the columns they need) and gives the
    planner real size statistics.  The table is deleted when the application ends.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    written = spark._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(written)
    return spark.read.parquet(path)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write when the caller names no path."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return posixpath.join(checkpoint_dir(spark), "outputs")


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return posixpath.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
