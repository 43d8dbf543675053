"""DataFrame -> DataFrame operators: windows, rankings, running aggregates, audits."""
