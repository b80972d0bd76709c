"""Column expressions shared by the operators: field splitting, integer parsing, page
delay, response-time bucket and first directory. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from crawlkit.functions.crawl import (
    SLOW_MS,
    FAST_MS,
    H1_TAG,
    UNKNOWN_DIR,
    EXTERNAL_DIR,
    delay_bucket,
    first_dir,
    int_div,
    is_valid_catalogue_row,
    page_delay,
)

__all__ = [
    "SLOW_MS",
    "FAST_MS",
    "H1_TAG",
    "UNKNOWN_DIR",
    "EXTERNAL_DIR",
    "delay_bucket",
    "first_dir",
    "int_div",
    "is_valid_catalogue_row",
    "page_delay",
]
