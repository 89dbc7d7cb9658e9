"""Generic DataFrame operators: skew-aware lookups, slowly changing dimensions, upserts, running totals and graphs."""
