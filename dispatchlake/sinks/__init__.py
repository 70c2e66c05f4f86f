"""Warehouse writers and the scenario query API over stored tables."""
