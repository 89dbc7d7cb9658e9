"""DataFrame transformations for the ledger marts: turnover, balances and the trial balance."""
