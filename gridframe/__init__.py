"""Spark pipelines that transform raw sector tables into an energy-system model of nodes, units and links."""

__version__ = "0.2.0"
