"""DataFrame building blocks: cleaning, lookups, measures over aggregates, period and scope cuts."""
