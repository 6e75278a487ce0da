"""Monthly spend reconciliation on Spark.

A ledger of postings, vendor forecast workbooks and a report template go in;
monthly totals per purchase order, a cost center -> WBS -> PO placement, the
merged report, audit extracts and data-quality exception summaries come out.
Every step is a lazy DataFrame transformation, so the whole job is planned by
Catalyst and runs on a cluster as it runs on a laptop.
"""

from spendweave.settings import LedgerRoles, Settings, TemplateLayout

__all__ = ["LedgerRoles", "Settings", "TemplateLayout"]
