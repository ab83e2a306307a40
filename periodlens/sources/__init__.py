"""Sources and sinks: declared schemas, file, table and JDBC readers, and the
dated report writer."""

from periodlens.sources.readers import (
    Ledger,
    MissingColumnsError,
    conform,
    conform_dim,
    conform_fact,
    conform_landing,
    conform_runs,
    read_landing,
    read_ledger,
    read_runs,
    read_source,
)

__all__ = [
    "Ledger",
    "MissingColumnsError",
    "conform",
    "conform_dim",
    "conform_fact",
    "conform_landing",
    "conform_runs",
    "read_landing",
    "read_ledger",
    "read_runs",
    "read_source",
]
