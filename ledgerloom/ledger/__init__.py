"""Ledger processing: change feed merges, balances, transfers and reversals."""
