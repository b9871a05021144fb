"""Plans: the reconciliation job end to end, publishing and consuming its output."""
