"""DataFrame operators: reports, lookups, fares, billing, writes, checks."""
