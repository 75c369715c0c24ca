"""Readers for drop folders, instrument logs, meter responses and the site registry."""
