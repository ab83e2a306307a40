"""Structured Streaming jobs that keep weekly totals, the report and the
ledger current as rows arrive."""
