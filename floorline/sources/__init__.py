"""Declared schemas, table readers, ledger text reader and sinks."""
