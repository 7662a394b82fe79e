"""Runnable jobs: each reads a ledger location, runs operators and returns a DataFrame."""
