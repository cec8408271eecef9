"""Domain-agnostic DataFrame transformations that tolerate heavily skewed keys."""
