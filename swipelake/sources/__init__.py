"""Sources and sinks: tables, message logs, ledgers and scratch storage."""
