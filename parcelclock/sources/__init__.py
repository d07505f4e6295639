"""Readers for the staged Parquet tables and for landed CSV files and workbooks."""
