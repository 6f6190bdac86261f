"""Small models fitted on ledgers and cleaned tables."""
