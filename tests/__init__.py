"""Tests for the kiosk warehouse."""
