"""Fact tables for orders, upsells, surveys, sessions and devices."""
