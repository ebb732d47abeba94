"""Readers: stored tables, CSV ledger exports, plain-text journals, JSON rules."""
