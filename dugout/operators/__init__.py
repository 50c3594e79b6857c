"""Generic table operators: key de-duplication, merges, conformance and data-quality checks."""
