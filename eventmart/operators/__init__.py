"""Reusable DataFrame transformations: layer cleaning rules and skew-resistant operators."""
