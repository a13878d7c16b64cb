"""Column functions: text folding and slugs, prices, UTC times, JSON fields, reviews."""
