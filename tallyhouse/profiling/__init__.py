"""Data profiling for raw text tables, to identify what the cleaning rules must handle."""
