"""Each job against its reference SQL, run by DuckDB over the same tables."""

from decimal import Decimal

import duckdb
import pytest

from spendweave.plans import jobs
from spendweave.plans import reference_sql as ref

TABLES = ("ledger_postings", "forecast_cells", "template_cells", "po_watchlist")

# Jobs checked on the table folder with nulls, repeated rows and repeated keys.
ODD_CHECKED = ("classify_postings", "clean_ledger_keys", "ledger_monthly", "exception_log",
               "po_placement", "forecast_monthly", "first_file_wins", "monthly_facts",
               "open_accruals", "suggest_missing_keys")

_MICRO = Decimal("0.000001")


def _cell(v):
    if isinstance(v, Decimal):
        return format(v.quantize(_MICRO), "f")
    if isinstance(v, (list, tuple)):
        return str([_cell(x) for x in v])
    return None if v is None else str(v)


def _bag(rows):
    return sorted((tuple(_cell(v) for v in r) for r in rows), key=repr)


def compare(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(ref.BY_QUERY[name])
    want = _bag(rel.fetchall())
    got = _bag(getattr(jobs, name)(spark, str(folder)).select(*rel.columns).collect())
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", sorted(ref.BY_QUERY))
def test_smallest_scale(spark, data_dir, name):
    compare(spark, data_dir / "sf0.001", name)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_odd_tables(spark, data_dir, name):
    compare(spark, data_dir / "odd", name)
