"""Reusable DataFrame transformations that are independent of storage locations."""
