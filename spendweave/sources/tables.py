"""The job's input tables, read from a folder of Parquet files or the catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("ledger_postings", "forecast_cells", "template_cells", "po_watchlist")


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of one reconciliation run, as lazy DataFrames.

    ledger: posted ledger lines, one row per source row, with a unique row_id
        that increases in file and row order.
    forecast_cells: the ordered forecast workbooks as a cell table.
    template_cells: the active sheet of the report template as a cell table.
    watchlist: optional named lists of POs (list_name, po).
    """

    ledger: DataFrame
    forecast_cells: DataFrame
    template_cells: DataFrame
    watchlist: DataFrame | None = None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Inputs from `<folder>/<table>.parquet` files."""
    return Inputs(ledger=read_table(spark, folder, "ledger_postings"),
                  forecast_cells=read_table(spark, folder, "forecast_cells"),
                  template_cells=read_table(spark, folder, "template_cells"),
                  watchlist=read_table(spark, folder, "po_watchlist"))


def read_catalog(spark: SparkSession, ledger: str, forecast_cells: str, template_cells: str,
                 watchlist: str | None = None) -> Inputs:
    """Inputs from catalog tables named by the caller."""
    return Inputs(ledger=spark.table(ledger), forecast_cells=spark.table(forecast_cells),
                  template_cells=spark.table(template_cells),
                  watchlist=spark.table(watchlist) if watchlist else None)
