"""Reconciliation of a transaction ledger against another system's customer table."""
