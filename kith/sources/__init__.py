"""Readers and writers for text edge lists, saved levels and incrementally updated tables."""
