"""Data quality checks for export rows that a report would reject, drop or duplicate."""
