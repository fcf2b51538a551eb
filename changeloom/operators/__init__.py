"""Table-agnostic change log transformations."""
