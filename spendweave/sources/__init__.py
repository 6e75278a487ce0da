"""Inputs: Parquet/catalog tables, workbook cell tables and the regions read from them."""
