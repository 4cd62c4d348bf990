"""Readers and writers: lake tables, keyed tables, CSV files, databases and topics."""
