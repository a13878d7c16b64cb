"""DataFrame operators: frontier, extraction, normalisation, merges and reshaping."""
