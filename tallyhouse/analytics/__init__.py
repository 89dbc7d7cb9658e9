"""Ledger analytics beyond the standard report: statements, positions, flows, approximate aggregates and models."""
