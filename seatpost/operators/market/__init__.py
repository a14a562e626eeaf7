"""Marketplace order, payment and inventory operators."""
