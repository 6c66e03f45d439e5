"""Denormalised feature tables for training recommendation models."""
