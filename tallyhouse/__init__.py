"""Tallyhouse: a purchase-order warehouse built, validated and analysed with Spark."""

__version__ = "0.1.0"
