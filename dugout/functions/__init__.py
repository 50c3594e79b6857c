"""Reusable Column builders: lenient parsing, safe ratios, pitch and PA classification, metrics."""
