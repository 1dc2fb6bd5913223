"""DataFrame-to-DataFrame operators: snapshot discovery, key checks, keyed merges and history."""
