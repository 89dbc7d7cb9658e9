"""Data quality checks and reconciliations for the loads, the marts and the report."""
