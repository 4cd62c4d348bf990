"""DataFrame operators that handle data skew."""
