"""Retail sales ELT on Spark: loads CSV files into a sales fact table enriched with weather."""

__version__ = "0.1.0"
