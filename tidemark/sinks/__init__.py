"""Sinks: Spark tables and JDBC targets bound by position, text folders, quarantines."""
