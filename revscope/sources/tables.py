"""Loading the input tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that a join may send to every task: some 100 MB of keys.
SENT_ROWS = 1_000_000


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes the columns a query does not use."""
    return spark.read.parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for staged and published tables.

    It is the session's ``spark.checkpoint.dir``.  Only a local session with no
    such setting gets a fresh folder of its own; a cluster session without it
    is an error, since a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    local = tempfile.mkdtemp(prefix="revscope-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/revscope/{purpose}/{uuid.uuid4().hex}"


def sent_if_few(df: DataFrame, n_rows: int) -> DataFrame:
    """``df`` for a join that leaves the other side in place, unless its ``n_rows`` are too many to send around."""
    return F.broadcast(df) if n_rows <= SENT_ROWS else df


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at the new path ``path`` and return the re-read table.

    This cuts the lineage: everything downstream reads the typed, columnar copy
    and a lost executor recomputes from the files, not from the raw inputs.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
