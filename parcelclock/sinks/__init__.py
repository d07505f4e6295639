"""Writers for tables, CSV reports and workbooks, all published as atomic releases."""
