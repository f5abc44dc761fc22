"""Reusable DataFrame transformations that stay distributed under data skew."""
