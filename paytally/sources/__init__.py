"""Readers for the payment source tables."""
