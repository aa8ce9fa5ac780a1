"""Loads, warehouse jobs and analytical queries."""
