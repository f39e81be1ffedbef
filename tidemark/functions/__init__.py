"""Column functions: surrogate keys, null-safe comparisons and text parsing."""
