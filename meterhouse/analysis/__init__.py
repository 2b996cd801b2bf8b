"""Analyses not covered by the dashboard, implemented as DataFrame transformations."""
