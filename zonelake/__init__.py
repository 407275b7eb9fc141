"""Zonelake turns messy CSV deliveries and repair-shop tables into clean tables and reports."""

__version__ = "0.1.0"
