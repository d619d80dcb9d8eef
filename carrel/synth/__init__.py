"""Synthetic lending data at any scale, for development and load testing."""
