"""Inputs and outputs: source feeds, raw files, warehouse tables and load control tables."""
