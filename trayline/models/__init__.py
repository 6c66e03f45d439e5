"""Upsell, modifier and menu recommendation models."""
