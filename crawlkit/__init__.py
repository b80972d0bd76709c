"""crawlkit: web-crawl reports and item co-occurrence on Spark DataFrames.

Operators are lazy functions from DataFrames to a DataFrame made of built-in Spark
expressions; readers and writers live in ``crawlkit.sources``, multi-step jobs that write
their results in ``crawlkit.plans``, incremental versions in ``crawlkit.streaming`` and
one callable per report, taking ``(spark, folder)``, in ``crawlkit.jobs``.
"""

__version__ = "0.1.0"
