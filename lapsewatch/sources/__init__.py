"""Readers for landed tables and for incoming ODS, XLSX and CSV files."""
