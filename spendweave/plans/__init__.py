"""Composed jobs: the whole reconciliation, its persisted outputs and per-step views."""
