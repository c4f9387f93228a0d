"""Readers and writers for the export, CSV files, feed records, job outputs and the warehouse."""
