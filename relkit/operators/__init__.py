"""DataFrame operators: reports, checks, loads, changes, counters, generators."""
