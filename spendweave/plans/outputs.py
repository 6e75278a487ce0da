"""Persisting a run: the six result tables, replaced as a whole by the next run.

A folder of outputs holds one folder per run and a manifest, a small table with one
row per finished run. A run's row is added last, as one new file, so readers see
the run before or the new one and never parts of both. Earlier runs stay until the
store's own rules expire them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendweave.plans.reconcile import Reconciliation

OUTPUT_NAMES = ("report", "forecast_audit", "ledger_audit", "exception_rows", "exception_detail",
                "exception_summary")

REPORT_COLUMNS = ["line_no", "po", "cost_center", "wbs", "month", "reversal", "forecast", "accrual",
                  "actual", "total"]

# Rows per output file, so one hot partition never becomes one huge file.
MAX_RECORDS_PER_FILE = 5_000_000

# The column that the folders of outputs with a cost center are named for.
PARTITION = "for_cost_center"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", split: bool = False) -> None:
    """Write (replacing) one output; with split, one that has a cost center is partitioned by it.

    The partition column is a copy, so the files keep the cost center as it is,
    '' and NULL apart. Rows of a cost center are brought together first, and a
    large one is split, so files are neither many and small nor huge.
    """
    writer_df = df
    parts = [PARTITION] if "cost_center" in df.columns and split else []
    if parts:
        key = F.coalesce(F.nullif(F.col("cost_center"), F.lit("")), F.lit("none"))
        writer_df = df.withColumn(PARTITION, key).hint("rebalance", PARTITION).sortWithinPartitions(PARTITION)
    w = (writer_df.write.mode("overwrite").format(fmt)
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE))
    if fmt == "csv":
        w = w.option("header", True)
    if parts:
        w = w.partitionBy(*parts)
    w.save(path)


def output_tables(rec: Reconciliation) -> dict[str, DataFrame]:
    """The six results of a run by output name."""
    return {
        "report": rec.report,
        "forecast_audit": rec.forecast_audit,
        "ledger_audit": rec.ledger_audit,
        "exception_rows": rec.exception_rows,
        "exception_detail": rec.exception_detail,
        "exception_summary": rec.exceptions_by_type,
    }


def write_outputs(spark: SparkSession, rec: Reconciliation, folder: str, fmt: str = "parquet",
                  further: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the six outputs as the current ones of `folder`; report each one's row count read back.

    `further` tables are written beside them, but not counted.
    """
    rec.validate()
    version, tables = f"{folder}/run-{uuid.uuid4().hex[:12]}", output_tables(rec)
    for name, df in (tables | (further or {})).items():
        write_table(df, f"{version}/{name}", fmt, split=True)
    manifest = f"{folder}/manifest"
    earlier = _manifest(spark, folder).agg({"run": "max"}).first()[0]
    (spark.createDataFrame([((earlier or 0) + 1, version)], MANIFEST_SCHEMA).coalesce(1)
     .write.mode("append").parquet(manifest))
    counts = [(name, read_output(spark, version, name, df, fmt=fmt).count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "output string, row_count bigint")


def write_report(spark: SparkSession, rec: Reconciliation, folder: str) -> DataFrame:
    """Write all outputs of a run as the current ones of `folder`; return the report read back."""
    write_outputs(spark, rec, folder, further={
        "exceptions_by_cost_center": rec.exceptions_by_cost_center, "skipped_pos": rec.skipped,
        "skipped_forecasts": rec.skipped_forecasts})
    return read_output(spark, current_run(spark, folder), "report", rec.report, REPORT_COLUMNS)


MANIFEST_SCHEMA = "run bigint, path string"


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def current_run(spark: SparkSession, folder: str) -> str:
    """The folder with the tables of the last finished run that wrote to `folder`."""
    last = _manifest(spark, folder).orderBy("run", "path", ascending=False).first()
    if last is None:
        raise FileNotFoundError(f"no finished run in {folder}")
    return last["path"]


def read_output(spark: SparkSession, folder: str, name: str, like: DataFrame,
                columns: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Read one written output back with the columns and types of `like`, the DataFrame written."""
    reader = spark.read.format(fmt).schema(like.schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    df = reader.load(f"{folder}/{name}")
    return df.select(*[F.col(c) for c in columns or like.columns])
