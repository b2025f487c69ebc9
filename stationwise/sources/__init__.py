"""Readers and writers of the readings table, the landed reports and the registry."""
