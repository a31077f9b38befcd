"""DataFrame-to-DataFrame operators: snapshots, changes, merges, history, checks."""
