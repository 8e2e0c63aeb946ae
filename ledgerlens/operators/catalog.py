"""Release discovery over crawled listing pages.

The listing site is a folder tree: a root page links year folders, a year folder links
ZIP releases named by quarter or quarter folders holding ZIPs. Pages are rows
``(url, html)``; following a link is an equi-join of ``page url + href`` with the page
table, so discovery is a fixed number of joins over small tables rather than a crawl.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.html_links import listing_links
from .ranking import latest_periods

# Links that lead back up the folder tree.
PARENT_LINKS = ("../", "..", "Parent Directory")
# The registry file offered on registry listing pages.
REGISTRY_FILE_NAME = "Relatorio_cadop.csv"

_QUARTER_TOKEN = r"(?i)([1-4])T([0-9]{4})"


def _child_links(links: DataFrame) -> DataFrame:
    return links.where(~F.col("href").isin(*PARENT_LINKS))


def _parsed_links(pages: DataFrame) -> DataFrame:
    """The pages' links, kept in the shared work folder: several joins read them, and parsing is the costly part."""
    work_dir(pages.sparkSession)
    return listing_links(pages).checkpoint()


def release_catalog(pages: DataFrame, root_url: str) -> DataFrame:
    """Every ZIP release ``(ano, trimestre, filename, url)`` reachable from the root page.

    A period published under several year folders keeps only its latest year's entries.
    """
    links = _child_links(_parsed_links(pages))
    name = F.regexp_replace("href", "/", "")
    years = (links.where((F.col("url") == root_url) & F.col("href").endswith("/") & name.rlike(r"^[0-9]+\z"))
             .select(F.concat(F.col("url"), F.col("href")).alias("year_url"),
                     name.cast("long").alias("year_folder")))
    on_year = (years.join(links, F.col("url") == F.col("year_url"))
               .select("year_url", "year_folder", "href"))

    folder_name = F.regexp_replace("href", "/", "")
    quarter_dirs = (on_year.where(F.col("href").endswith("/") & folder_name.rlike(r"(?i)^[1-4]T[0-9]{4}\z"))
                    .select("year_folder",
                            F.concat(F.col("year_url"), F.col("href")).alias("dir_url"),
                            F.regexp_extract(folder_name, _QUARTER_TOKEN, 1).cast("int").alias("trimestre"),
                            F.regexp_extract(folder_name, _QUARTER_TOKEN, 2).cast("int").alias("ano")))
    in_dirs = (quarter_dirs.join(links, F.col("url") == F.col("dir_url"))
               .where(F.lower("href").endswith(".zip"))
               .select("ano", "trimestre", F.col("href").alias("filename"),
                       F.concat(F.col("dir_url"), F.col("href")).alias("url"), "year_folder"))

    direct = (on_year.where(F.lower("href").endswith(".zip") & F.col("href").rlike(_QUARTER_TOKEN))
              .select(F.regexp_extract("href", _QUARTER_TOKEN, 2).cast("int").alias("ano"),
                      F.regexp_extract("href", _QUARTER_TOKEN, 1).cast("int").alias("trimestre"),
                      F.col("href").alias("filename"),
                      F.concat(F.col("year_url"), F.col("href")).alias("url"), "year_folder"))

    entries = in_dirs.unionByName(direct)
    # Each url once: keep the reading from the latest year folder.
    entries = (entries.groupBy("url")
               .agg(F.max_by(F.struct("ano", "trimestre", "filename", "year_folder"), "year_folder").alias("e"))
               .select("url", "e.*"))
    latest_year = entries.groupBy("ano", "trimestre").agg(F.max("year_folder").alias("_latest"))
    kept = (entries.join(latest_year, ["ano", "trimestre"])
            .where(F.col("year_folder") == F.col("_latest")))
    return kept.select("ano", "trimestre", "filename", "url")


def release_discovery(pages: DataFrame, root_url: str, periods: int = 3) -> DataFrame:
    """Catalogue entries of the ``periods`` most recent periods that have entries."""
    return latest_periods(release_catalog(pages, root_url), periods).select("ano", "trimestre", "filename", "url")


def pending_releases(pages: DataFrame, landed_paths: DataFrame, root_url: str, periods: int = 3) -> DataFrame:
    """Discovered releases not yet landed at ``<ano>/<q>T<ano>/<filename>`` (exact match)."""
    found = release_discovery(pages, root_url, periods)
    with_path = found.withColumn(
        "path", F.concat_ws("/", F.col("ano").cast("string"),
                            F.concat(F.col("trimestre").cast("string"), F.lit("T"), F.col("ano").cast("string")),
                            F.col("filename")))
    landed = landed_paths.select("path")
    return with_path.join(landed, "path", "left_anti").select("ano", "trimestre", "filename", "url")


def registry_link(pages: DataFrame, file_name: str = REGISTRY_FILE_NAME) -> DataFrame:
    """Per page: the exact registry file link, else the first ``.csv`` link, else nothing."""
    links = listing_links(pages)
    exact = F.col("href") == F.lit(file_name)
    candidates = links.where(exact | F.lower("href").endswith(".csv"))
    best = candidates.groupBy("url").agg(F.min_by("href", F.struct((~exact).alias("_not_exact"), "pos")).alias("href"))
    return best.select("url", "href", F.concat(F.col("url"), F.col("href")).alias("link_url"))


def listing_crawl_depth(pages: DataFrame, root_url: str) -> DataFrame:
    """Pages reachable from the root by folder links, with their fewest-links depth.

    Breadth-first: each level joins the last level's pages with the folder links, minus pages
    already reached. Both are cut from their lineage at every level, so a level costs the same
    however deep the tree is.
    """
    links = _parsed_links(pages)
    folder_links = (links.where(F.col("href").endswith("/") & ~F.col("href").isin("../", "..")
                                & ~F.col("href").contains("?") & ~F.col("href").contains(":"))
                    .select("url", F.concat(F.col("url"), F.col("href")).alias("target"))
                    .join(pages.select(F.col("url").alias("target")), "target", "left_semi")
                    .distinct().checkpoint())
    reached = pages.where(F.col("url") == root_url).select("url", F.lit(0).alias("depth")).checkpoint()
    depth = 0
    while True:
        depth += 1
        last = reached.where(F.col("depth") == depth - 1)
        found = (last.join(folder_links, "url").select(F.col("target").alias("url")).distinct()
                 .join(reached.select("url"), "url", "left_anti").select("url", F.lit(depth).alias("depth")).checkpoint())
        if found.isEmpty():
            return reached
        reached = reached.unionByName(found).checkpoint()
