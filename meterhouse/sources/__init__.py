"""Readers for data fetched from the gateway."""
