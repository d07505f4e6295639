"""The daily route report, the period route report and the province review."""
