"""DataFrame operators over catalog listings, ledger extracts, job steps and run logs."""
