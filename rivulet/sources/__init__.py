"""Readers for message logs, CSV files, keyed stores and counting streams."""
