"""DataFrame-to-DataFrame operators: record typing, constraints and joins."""
