"""Domain-agnostic table operators that handle data skew."""
