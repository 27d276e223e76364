"""Table operators, grouped by topic."""
