"""Warehouse transformations, implemented as DataFrame-to-DataFrame functions."""
