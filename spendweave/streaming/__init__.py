"""Streaming jobs: the ledger staged and the monthly totals kept current as rows land."""
