"""Trayline: a PySpark warehouse for restaurant self-order kiosks.

Transforms raw order documents, device events and master-data feeds into dimensions, facts, reports
and model features. Run ``python -m trayline --help`` to list the available jobs.
"""
