"""Decoding and analysis of solar tracker commands, replies and motion."""
