"""Dimension, fact, view and audit builders over the raw sources."""
