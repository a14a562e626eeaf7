"""Micro-batch streaming jobs that resume after a restart without data loss or duplicates."""
