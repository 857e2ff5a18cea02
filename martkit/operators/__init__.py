"""DataFrame operators: checks, reshaping, incremental strategies, history, stored tables."""
