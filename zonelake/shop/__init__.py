"""Repair shop analytics: dashboard panels, trends, products, order history and database import."""
