"""Table-agnostic DataFrame transformations that perform no writes."""
