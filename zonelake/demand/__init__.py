"""Repair demand analysis combining accidents, holidays and shop orders."""
