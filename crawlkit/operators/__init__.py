"""Lazy DataFrame operators: crawl reports, link reports, co-occurrence and graph jobs."""
