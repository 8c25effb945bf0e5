"""Topics, the offset ledger and other stored tables."""
