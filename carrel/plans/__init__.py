"""Lending and review business logic, implemented as DataFrame transformations."""
