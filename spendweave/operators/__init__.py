"""Set-based operators of the reconciliation, one module per stage."""
