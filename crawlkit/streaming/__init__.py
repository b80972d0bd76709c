"""Incremental versions of the reports with Structured Streaming.

Each stream reads a table folder (or one file) with the file source, applies the same
operators as the batch reports, keeps its progress and operator state in a checkpoint
folder and writes to durable output, so a stopped run resumes where it left off without
losing or double counting rows.
"""
