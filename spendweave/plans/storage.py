"""Where a run writes: a folder under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Folders written inside the innermost intermediates() block, while there is one.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    When the setting is absent on a local session (tests, a laptop run), a
    fresh folder is made and set as the checkpoint folder; on a cluster the
    setting is required, because a machine-local folder would be lost.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="spendweave-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs, under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a new folder under the shared folder and read it back.

    Used for narrow intermediate results that several outputs read: later
    steps scan a compact Parquet table instead of recomputing its lineage (and
    rescanning the wide ledger), and a lost executor costs only a re-read.
    """
    path = run_folder(df.sparkSession, name)
    written = _written.get()
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the tables that materialize() wrote in it, also after a failure.

    What the block leaves behind must be written by then: results that still
    read an intermediate table can't be used after it.
    """
    written: list[str] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for path in written:
            at = jvm.org.apache.hadoop.fs.Path(path)
            at.getFileSystem(conf).delete(at, True)
