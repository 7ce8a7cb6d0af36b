"""Warehouse layers: raw text, typed staging, derived transform tables, and a star schema with its views."""
