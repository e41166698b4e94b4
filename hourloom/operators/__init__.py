"""Reusable, skew-tolerant DataFrame transformations: no single key has to fit in one task."""
