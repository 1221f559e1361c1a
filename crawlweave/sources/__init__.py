"""Readers for the input tables, push envelopes, crawl files and stored posts."""
