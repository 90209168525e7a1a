"""Column expressions shared by the analyses (dates, rounding, status, segments)."""
