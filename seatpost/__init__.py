"""Spark jobs for seat inventory, notification delivery and marketplace orders."""

__version__ = "0.1.0"
