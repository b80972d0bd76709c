"""Readers for the crawl and (key, item) tables, text-line scans and the TSV writer."""
