"""DataFrame operators: segment matching, daily and weekly totals, report
metrics and sections, ledger checks and customer-level analyses."""
