"""Readers: project tables, raw uploaded files, CSV and XLSX."""
