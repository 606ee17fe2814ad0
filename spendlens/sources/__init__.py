"""Readers, cleaning, landed-feed parsing and sinks."""
