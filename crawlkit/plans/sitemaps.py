"""Sitemap files: the addresses of all working pages as plain text, one a line.

A file holds addresses of one protocol and host only, and stays within the limits that search
engines set for a file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.functions.crawl import is_valid_catalogue_row
from crawlkit.operators.crawl import latest_fetch_per_page
from crawlkit.operators.ordered import in_pieces, running_sum
from crawlkit.session import stored
from crawlkit.sources.tsv import fail_if_exists

MAX_URLS = 50_000
MAX_BYTES = 52_428_800
# Addresses of this many characters or more are left out.
TOO_LONG = 2_048
WORKING_CODE = r"^\s*200\s*$"
# Characters that stand for themselves in a path though form encoding escapes them; "%" comes last.
PATH_CHARACTERS = "~!$&'()+,;=:@/?%"


def encoded_path(path: str | Column) -> Column:
    """``path`` with every UTF-8 byte that may not stand in an address as % and two hex digits."""
    form = F.replace(F.url_encode(path), F.lit("+"), F.lit("%20"))
    return reduce(lambda text, c: F.replace(text, F.lit(f"%{ord(c):02X}"), F.lit(c)), PATH_CHARACTERS, form)


def page_addresses(urlids: DataFrame, urlinfos: DataFrame) -> DataFrame:
    """(site, url): distinct web addresses of pages whose latest fetch worked; site is protocol and
    host."""
    working = latest_fetch_per_page(urlinfos).where(F.col("http_code").rlike(WORKING_CODE)).select("url_id")
    pages = urlids.where(is_valid_catalogue_row("url_id", "path") & F.lower("protocol").isin("http", "https") & (F.col("host") != ""))
    site = F.concat(F.lower("protocol"), F.lit("://"), F.lower("host"))
    urls = pages.join(working, "url_id", "left_semi").select(site.alias("site"), F.concat(site, encoded_path("path")).alias("url"))
    return urls.where(F.length("url") < TOO_LONG).distinct()


def write_sitemaps(spark: SparkSession, urlids: DataFrame, urlinfos: DataFrame, out_folder: str, max_urls: int = MAX_URLS) -> DataFrame:
    """Write the sitemap files to ``out_folder``, which must not exist yet, and return (url, file):
    every address and the path of its file below the folder.

    Addresses are numbered within their site and cut into files by number. A site's files hold as
    many as fit even if all were as long as its longest, so no file can pass the limit in bytes.
    Numbering runs over all tasks, as one site may hold nearly all pages."""
    if max_urls < 1:
        raise ValueError("max_urls must be a positive integer")
    fail_if_exists(spark, out_folder)
    urls = in_pieces(page_addresses(urlids, urlinfos), "site", "url")
    longest = stored(urls.groupBy("site").agg(F.max(F.octet_length("url") + 1).alias("longest")), "sites")
    numbered = running_sum(urls, "site", "url", name="number", value=F.lit(1)).join(longest, "site")
    lines = F.least(F.lit(max_urls), F.floor(F.lit(MAX_BYTES) / F.col("longest")))
    # Hosts may be longer than a folder's name can be.
    name = F.concat_ws("-", F.substring(F.sha2("site", 256), 1, 32), F.floor((F.col("number") - 1) / lines).cast("string"))
    files = numbered.select(F.col("url").alias("value"), name.alias("sitemap"))
    files.repartition("sitemap").write.mode("error").partitionBy("sitemap").text(out_folder)
    written = spark.read.schema("value string, sitemap string").option("lineSep", "\n").text(out_folder)
    file = F.concat(F.lit("sitemap="), "sitemap", F.lit("/"), F.col("_metadata.file_name"))
    return written.select(F.col("value").alias("url"), file.alias("file"))
