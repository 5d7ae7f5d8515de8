"""Readers for stored tables and raw text drops, feed parsers and writers."""
