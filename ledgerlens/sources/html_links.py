"""Link extraction from listing pages stored as ``(url, html)`` rows.

Each page is parsed by the standard library's HTML parser inside a vectorised pandas
UDF: tag and attribute names in any case, quoted or bare values, character references
decoded, and nothing inside comments, ``<script>`` or ``<style>`` counted. Only the
``html`` column travels to Python; the result is exploded on the JVM side.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package


class _AnchorCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for name, value in attrs:
                if name == "href":
                    if value:
                        self.hrefs.append(value)
                    break


def anchors(html: str | None) -> list[str]:
    """Non-empty ``<a href>`` values of one page, in document order, unresolved."""
    if not html:
        return []
    parser = _AnchorCollector()
    parser.feed(html)
    parser.close()
    return parser.hrefs


@F.pandas_udf(T.ArrayType(T.StringType()))
def _anchors_udf(html: pd.Series) -> pd.Series:
    return html.map(anchors)


def listing_links(pages: DataFrame) -> DataFrame:
    """One row per kept link: ``url, pos, href`` with ``pos`` counting from 1 per page."""
    ship_package(pages.sparkSession)
    exploded = pages.select("url", F.posexplode(_anchors_udf(F.col("html"))).alias("p0", "href"))
    return exploded.select("url", (F.col("p0") + 1).cast("int").alias("pos"), "href")
