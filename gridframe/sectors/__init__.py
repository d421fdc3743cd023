"""Sector importers. Each transforms raw tables into one stored dataset of entities and values."""
