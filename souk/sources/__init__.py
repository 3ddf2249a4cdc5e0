"""Table I/O: request and account tables, the catalog table, event sinks."""
