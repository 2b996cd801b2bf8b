"""Tests for the corpus operators, checked against brute-force references, round trips or held-out labels."""
