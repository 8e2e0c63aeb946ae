"""Raw-file readers on small made-up files: dialects, encodings, quoting, workbooks and archives.

All file contents below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

from ledgerlens.sources import archives, delimited, ingest, workbooks
from ledgerlens.sources.html_links import listing_links
from ledgerlens.operators import catalog

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _xlsx(sheets: dict[str, list[list[tuple[str, object]]]]) -> bytes:
    """A minimal workbook; each cell is (kind, value) with kind 's' shared, 'i' inline or 'n' numeric."""
    shared: list[str] = []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        rels, entries, parts = [], [], []
        for i, (name, rows) in enumerate(sheets.items(), start=1):
            xml_rows = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, cell in enumerate(row):
                    if cell is None:
                        continue
                    ref = f"{chr(65 + c)}{r}"
                    kind, value = cell
                    if kind == "s":
                        shared.append(value)
                        cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                    elif kind == "i":
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
                    else:
                        cells.append(f'<c r="{ref}"><v>{value}</v></c>')
                xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
            parts.append((f"xl/worksheets/sheet{i}.xml",
                          f'<worksheet {_NS}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'))
            rels.append(f'<Relationship Id="rId{i}" Type="x/worksheet" Target="worksheets/sheet{i}.xml"/>')
            entries.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
        rels.append('<Relationship Id="rIdS" Type="x/sharedStrings" Target="sharedStrings.xml"/>')
        z.writestr("xl/workbook.xml", f'<workbook {_NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                                      f'2006/relationships"><sheets>{"".join(entries)}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                                                 f'2006/relationships">{"".join(rels)}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {_NS}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for name, xml in parts:
            z.writestr(name, xml)
    return buf.getvalue()


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


BOOK = _xlsx({
    "Capa": [[("s", "Relatorio")]],
    "Dados": [[("s", "REG_ANS"), ("s", "Descrição"), ("s", "VL_SALDO_FINAL")],
              [("s", "100001"), ("s", "Despesas com eventos"), ("n", "1234.56")],
              [("n", "100002"), ("i", "Despesas com sinistros"), ("s", "1.234")],
              [("s", "100003"), None, ("n", "5")],
              [("s", "100004"), ("s", "Outras"), None]],
})

FILES = {
    # UTF-8 with BOM, ';', a quoted field with doubled quotes and a line break, a short and a long row.
    "2025/1T2025/a/semicolon.csv": ("\ufeffREG_ANS;DESCRICAO;VL_SALDO_FINAL\n"
                                    '100001;"Despesas ""com"" eventos\nsegunda linha";1.234,56\n'
                                    "100002;Despesas com sinistros\n"
                                    "100003;Outras;10,00;extra;campos\n\n").encode("utf-8"),
    # Latin-1, tab, differing header spellings.
    "2025/1T2025/b/latin.txt": "Registro ANS\tDescrição\tVl. Saldo Final (R$)\r\n100005\tDespesas\t-5,5\r\n"
                               .encode("latin-1"),
    # Reordered columns with a pipe separator.
    "2025/1T2025/c/pipe.CSV": b"vl_saldo_final|descricao|reg_ans\n7.5|Eventos|100006\n",
    # No closing-balance column: skipped.
    "2025/1T2025/d/nocol.csv": b"REG_ANS;DESCRICAO\n100007;Despesas\n",
    "2024/4T2024/book.xlsx": BOOK,
    "2025/2T2025.zip": _zip({"x.csv": b"REG_ANS,DESCRICAO,VL_SALDO_FINAL\n100008,Despesas,\"1,5\"\n",
                             "inner.zip": _zip({"y.csv": b"REG_ANS;DESCRICAO;VL_SALDO_FINAL\n1;2;3\n"}),
                             "../evil.csv": b"REG_ANS;DESCRICAO;VL_SALDO_FINAL\n9;9;9\n",
                             "docs/": b""}),
    "2025/3T2025/broken.zip": b"PK\x03\x04 truncated",
    "sem_periodo/file.csv": b"REG_ANS;DESCRICAO;VL_SALDO_FINAL\n1;2;3\n",
}


def _files(spark):
    rows = [(p, dt.datetime(2025, 1, 1), len(c), bytearray(c)) for p, c in FILES.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_zip_scan_expands_members_and_reports_bad_archives(spark):
    files = _files(spark)
    members = sorted(r.path for r in archives.zip_scan(files).collect())
    assert members == ["2025/2T2025/inner.zip", "2025/2T2025/x.csv"]
    assert [r.archive for r in archives.archive_report(files).collect()] == ["2025/3T2025/broken.zip"]


def test_delimited_scan_settles_dialects(spark):
    got = {r.path: (r.encoding, r.separator, r.status, r.data_lines)
           for r in delimited.delimited_scan(archives.with_members(_files(spark))).collect()}
    assert got["2025/1T2025/a/semicolon.csv"] == ("UTF-8", ";", "read", 3)
    assert got["2025/1T2025/b/latin.txt"] == ("ISO-8859-1", "\t", "read", 1)
    assert got["2025/1T2025/c/pipe.CSV"] == ("UTF-8", "|", "read", 1)
    assert got["2025/1T2025/d/nocol.csv"] == ("UTF-8", None, "skipped", None)
    assert got["2025/2T2025/x.csv"] == ("UTF-8", ",", "read", 1)


def test_xlsx_scan_reads_cached_values(spark):
    rows = sorted(workbooks.xlsx_scan(_files(spark)).collect())
    assert [(r.sheet, r.row_number, r.reg_ans, r.descricao, r.vl_saldo_final) for r in rows] == [
        ("Dados", 2, "100001", "Despesas com eventos", Decimal("1234.56000")),
        ("Dados", 3, "100002", "Despesas com sinistros", Decimal("1234.00000")),
        ("Dados", 5, "100004", "Outras", Decimal("0.00000")),
    ]


def test_ledger_ingest_files_tags_period_from_path(spark):
    rows = ingest.ledger_ingest_files(_files(spark)).collect()
    got = sorted((r.source_path, r.ano, r.trimestre, r.reg_ans, r.descricao, r.vl_saldo_final) for r in rows)
    assert got == sorted([
        ("2025/1T2025/a/semicolon.csv", 2025, 1, "100001", 'Despesas "com" eventos\nsegunda linha',
         Decimal("1234.56000")),
        ("2025/1T2025/a/semicolon.csv", 2025, 1, "100002", "Despesas com sinistros", Decimal("0.00000")),
        ("2025/1T2025/a/semicolon.csv", 2025, 1, "100003", "Outras", Decimal("10.00000")),
        ("2025/1T2025/b/latin.txt", 2025, 1, "100005", "Despesas", Decimal("-5.50000")),
        ("2025/1T2025/c/pipe.CSV", 2025, 1, "100006", "Eventos", Decimal("7.50000")),
        ("2025/2T2025/x.csv", 2025, 2, "100008", "Despesas", Decimal("1.50000")),
        ("2024/4T2024/book.xlsx", 2024, 4, "100001", "Despesas com eventos", Decimal("1234.56000")),
        ("2024/4T2024/book.xlsx", 2024, 4, "100002", "Despesas com sinistros", Decimal("1234.00000")),
        ("2024/4T2024/book.xlsx", 2024, 4, "100004", "Outras", Decimal("0.00000")),
    ])
    manifest = {r.path for r in ingest.file_manifest(_files(spark)).collect()}
    assert "sem_periodo/file.csv" not in manifest and "2025/2T2025/x.csv" in manifest


def test_harmonize_headers_first_match_wins(spark):
    files = spark.createDataFrame(
        [("2025/1T2025/h.csv", bytearray("Reg. ANS;REGISTRO_ANS;Descrição;VL SALDO FINAL;vl_saldo_final_2\n"
                                         "1;2;3;4;5\n".encode()))], "path string, content binary")
    got = [(r.pos, r.norm_key, r.role) for r in delimited.harmonize_headers(files).orderBy("pos").collect()]
    assert got == [(1, "regans", "reg"), (2, "registroans", None), (3, "descricao", "desc"),
                   (4, "vlsaldofinal", "val"), (5, "vlsaldofinal2", None)]


def test_listing_links_follow_html_rules(spark):
    html = ('<html><!-- <a href="hidden.zip">x</a> --><script>var a = \'<a href="js.zip">\';</script>'
            '<A HREF="UP.zip">u</A><a href=\'single.zip\'>s</a><a href=bare.zip>b</a>'
            '<a href="">empty</a><a name="x">no href</a><a href="a&amp;b.zip">amp</a></html>')
    pages = spark.createDataFrame([("https://x.example/", html)], "url string, html string")
    got = [(r.pos, r.href) for r in listing_links(pages).collect()]
    assert got == [(1, "UP.zip"), (2, "single.zip"), (3, "bare.zip"), (4, "a&b.zip")]


def test_release_catalog_keeps_latest_year_folder(spark):
    root = "https://x.example/dc/"
    pages = spark.createDataFrame([
        (root, '<a href="../">up</a><a href="2023/">2023/</a><a href="2024/">2024/</a><a href="docs/">d</a>'),
        (root + "2023/", '<a href="4T2023.zip">z</a><a href="3t2023.ZIP">z</a><a href="notes.txt">n</a>'),
        (root + "2024/", '<a href="1T2024/">q</a><a href="x_4T2023_retificada.zip">r</a>'),
        (root + "2024/1T2024/", '<a href="1T2024.zip">z</a><a href="extra.zip">e</a>'),
    ], "url string, html string")
    got = sorted((r.ano, r.trimestre, r.url) for r in catalog.release_catalog(pages, root).collect())
    assert got == [(2023, 3, root + "2023/3t2023.ZIP"), (2023, 4, root + "2024/x_4T2023_retificada.zip"),
                   (2024, 1, root + "2024/1T2024/1T2024.zip"), (2024, 1, root + "2024/1T2024/extra.zip")]
    depth = {r.url: r.depth for r in catalog.listing_crawl_depth(pages, root).collect()}
    assert depth == {root: 0, root + "2023/": 1, root + "2024/": 1, root + "2024/1T2024/": 2}
    latest = catalog.release_discovery(pages, root, 2).select("ano", "trimestre").distinct().collect()
    assert sorted(tuple(r) for r in latest) == [(2023, 4), (2024, 1)]
    landed = spark.createDataFrame([("2024/1T2024/1T2024.zip",)], "path string")
    pending = sorted(r.filename for r in catalog.pending_releases(pages, landed, root, 2).collect())
    assert pending == ["extra.zip", "x_4T2023_retificada.zip"]


def test_caller_supplied_separator(spark):
    files = spark.createDataFrame([("2025/1T2025/x.csv", bytearray(b"REG_ANS#DESCRICAO#VL_SALDO_FINAL\n1#Despesas#2\n"))],
                                  "path string, content binary")
    assert delimited.delimited_scan(files).first().status == "skipped"
    got = delimited.delimited_scan(files, separators=("#",)).first()
    assert (got.separator, got.status, got.data_lines) == ("#", "read", 1)
    assert [tuple(r) for r in delimited.text_rows(files, separators=("#",)).collect()] == \
        [("2025/1T2025/x.csv", "1", "Despesas", "2")]


def test_very_long_quoted_field(spark):
    # A made-up description far longer than any real one, with doubled quotes inside.
    desc = '"' + ('Despesas com eventos ""x"" ' * 8000) + '"'
    content = ("REG_ANS;DESCRICAO;VL_SALDO_FINAL\n1;" + desc + ";5,0\n2;curta;1\n").encode()
    files = spark.createDataFrame([("2025/1T2025/long.csv", bytearray(content))], "path string, content binary")
    rows = delimited.text_statement_rows(files).collect()
    assert len(rows) == 2
    assert rows[0].descricao == 'Despesas com eventos "x" ' * 8000
    assert rows[1].reg_ans == "2"


def test_archive_with_a_corrupt_member_yields_nothing(spark):
    good = _zip({"a.csv": b"REG_ANS;DESCRICAO;VL_SALDO_FINAL\n1;Despesas com eventos;2\n" * 50,
                 "b.csv": b"REG_ANS;DESCRICAO;VL_SALDO_FINAL\n3;Despesas com eventos;4\n" * 50})
    # Made-up damage: flip bytes inside the second member's stored data.
    cut = good.rfind(b"b.csv", 0, len(good) // 2 + len(good) // 4)
    damaged = bytearray(good)
    for i in range(cut + 40, cut + 60):
        damaged[i] ^= 0xFF
    files = spark.createDataFrame([("2025/1T2025.zip", damaged)], "path string, content binary")
    assert archives.zip_scan(files).count() == 0
    assert [r.status for r in archives.archive_report(files).collect()] == ["unreadable"]
