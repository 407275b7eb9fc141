"""Readers for delivered files, stored tables and SQL databases."""
