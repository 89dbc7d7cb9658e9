"""A bank's ledger warehouse on Spark: feed ingestion, daily marts and the monthly trial balance."""

__version__ = "0.1.0"
