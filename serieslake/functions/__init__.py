"""Scalar column helpers (dates, casts, ratios, cube offsets)."""
