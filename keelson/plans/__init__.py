"""Jobs: compositions of operators with real reads, writes and commits."""
