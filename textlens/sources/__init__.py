"""Scans and sinks: Parquet tables with declared schemas, lossless CSV/TSV folders, pandas frames."""
