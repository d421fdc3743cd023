"""Transformations that combine sector datasets into a single graph of nodes, units and links."""
