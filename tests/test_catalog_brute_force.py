"""Release catalogue, discovery, registry link and crawl depth against plain-Python loops."""

from __future__ import annotations

import os
import re
from collections import deque

import duckdb
import pytest

from ledgerlens.operators import catalog
from ledgerlens.sources.html_links import anchors

ROOT = "https://dados.example/plano-saude/demonstracoes_contabeis/"
TOKEN = re.compile(r"([1-4])[Tt]([0-9]{4})")


def _pages(folder):
    rows = duckdb.sql(f"SELECT url, html FROM read_parquet('{folder}/listing_pages.parquet')").fetchall()
    return {url: anchors(html) for url, html in rows}


def _catalog(links):
    entries = {}
    for href in links.get(ROOT, []):
        name = href.replace("/", "")
        if href in ("../", "..", "Parent Directory") or not href.endswith("/") or not name.isdigit():
            continue
        year_url, year = ROOT + href, int(name)
        for link in links.get(year_url, []):
            if link in ("../", "..", "Parent Directory"):
                continue
            folder = link.replace("/", "")
            if link.endswith("/") and re.fullmatch(r"[1-4][Tt][0-9]{4}", folder):
                q, y = int(folder[0]), int(folder[2:])
                for z in links.get(year_url + link, []):
                    if z not in ("../", "..", "Parent Directory") and z.lower().endswith(".zip"):
                        entries.setdefault(year_url + link + z, []).append((y, q, z, year))
            elif link.lower().endswith(".zip") and TOKEN.search(link):
                m = TOKEN.search(link)
                entries.setdefault(year_url + link, []).append((int(m.group(2)), int(m.group(1)), link, year))
    chosen = {url: max(found, key=lambda e: e[3]) for url, found in entries.items()}
    latest = {}
    for y, q, _, year in chosen.values():
        latest[(y, q)] = max(latest.get((y, q), year), year)
    return {(y, q, f, url) for url, (y, q, f, year) in chosen.items() if year == latest[(y, q)]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_matches_loops(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    links = _pages(path)
    pages = spark.read.parquet(os.path.join(path, "listing_pages.parquet"))
    expected = _catalog(links)
    got = {tuple(r) for r in catalog.release_catalog(pages, ROOT).collect()}
    assert got == expected
    newest = sorted({(y, q) for y, q, _, _ in expected}, reverse=True)[:3]
    got_recent = {tuple(r) for r in catalog.release_discovery(pages, ROOT, 3).collect()}
    assert got_recent == {e for e in expected if (e[0], e[1]) in newest}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registry_link_and_depth_match_loops(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    links = _pages(path)
    pages = spark.read.parquet(os.path.join(path, "listing_pages.parquet"))
    expected_links = {}
    for url, hrefs in links.items():
        exact = [h for h in hrefs if h == "Relatorio_cadop.csv"]
        csvs = [h for h in hrefs if h.lower().endswith(".csv")]
        if exact or csvs:
            pick = exact[0] if exact else csvs[0]
            expected_links[url] = (pick, url + pick)
    got_links = {r.url: (r.href, r.link_url) for r in catalog.registry_link(pages).collect()}
    assert got_links == expected_links

    depth = {ROOT: 0}
    queue = deque([ROOT])
    while queue:
        url = queue.popleft()
        for href in links.get(url, []):
            target = url + href
            if (href.endswith("/") and href not in ("../", "..") and "?" not in href and ":" not in href
                    and target in links and target not in depth):
                depth[target] = depth[url] + 1
                queue.append(target)
    got_depth = {r.url: r.depth for r in catalog.listing_crawl_depth(pages, ROOT).collect()}
    assert got_depth == depth


def test_a_deep_chain_of_folders_is_crawled_to_its_end(spark):
    root = "https://x.example/"
    rows = [(root + "".join(f"d{i}/" for i in range(k)), f'<a href="d{k}/">next</a><a href="../">up</a>') for k in range(21)]
    pages = spark.createDataFrame(rows, "url string, html string")
    found = {r.url: r.depth for r in catalog.listing_crawl_depth(pages, root).collect()}
    assert found == {url: k for k, (url, _) in enumerate(rows)}
