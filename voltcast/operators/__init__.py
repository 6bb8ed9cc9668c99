"""DataFrame operators: cleaning, demand series, features, statistics, splits."""
