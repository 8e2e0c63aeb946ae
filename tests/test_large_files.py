"""Files cut into tiny chunks give the rows of a plain reader, wherever the cuts fall. Contents are made up."""

from __future__ import annotations

import csv
import io
import random
import timeit
from decimal import Decimal

import pytest
from ledgerlens.sources.large_files import ends_inside, read_folder

HEADER = "DATA;REG_ANS;DESCRIÇÃO;VL_SALDO_FINAL\n"
PARTS = ["a", "b c", '"', '""', ";", "\n", "\r\n", "é", " ", "x\ny", '"q";"r"', "|", ","]


def _content(seed: int) -> str:
    """Records of random fields, quoted as the csv writer does, with stray quotes inside plain text."""
    rng, out = random.Random(seed), io.StringIO()
    writer = csv.writer(out, delimiter=";", lineterminator="\n")
    for i in range(60):
        writer.writerow(["2024", "".join(rng.choices(PARTS, k=rng.randrange(4))), "".join(rng.choices(PARTS, k=3)), f"{i},5"])
        if rng.random() < 0.2:
            out.write(f'2024;5" pipe;say "hi" now;{i}\n')
        if rng.random() < 0.1:
            out.write(rng.choice(["\n", "  \n", "2024;short\n"]))
    return HEADER + out.getvalue()


def _plainly(text: str):
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=";") if len(r) > 1 or (r and r[0].strip())][1:]
    return [tuple((r + [""] * 4)[1:4]) for r in rows]


def _sorted(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("chunk", [23, 200, 1 << 20])
def test_chunks_give_the_rows_of_a_plain_reader(spark, scratch, chunk):
    texts = {"1T2024": _content(1), "2T2024": _content(2), "3T2024": HEADER, "4T2024": HEADER + '2024;1;"no end;\n5\n'}
    for label, text in texts.items():
        encoding = "latin-1" if label == "2T2024" else "utf-8-sig"
        with open(f"{scratch}/{label}.csv", "w", encoding=encoding, newline="") as file:
            file.write(text)
    with open(f"{scratch}/1T2023.csv", "w") as file:
        file.write("A;B\n1;2\n")
    got = read_folder(spark, scratch, chunk=chunk).collect()
    expected = [(2024, int(label[0]), reg or None, text or None, Decimal(value.replace(",", ".") or 0))
                for label, content in texts.items() for reg, text, value in _plainly(content)]
    assert _sorted((r.ano, r.trimestre, r.reg_ans, r.descricao, r.vl_saldo_final.normalize()) for r in got) == \
        _sorted((*row[:4], row[4].normalize()) for row in expected)


def test_how_lines_end():
    assert not ends_inside(b'a;"b";c\n', ";", False)
    assert ends_inside(b'a;"b\n', ";", False) and not ends_inside(b'a;"b\n', ",", False)
    assert ends_inside(b'x "" y\n', ";", True) and not ends_inside(b'x";y\n', ";", True)
    assert not ends_inside(b'5" pipe;"a""";b "c"\n', ";", False)


def test_text_without_quotes_is_looked_through_as_fast_as_bytes_are_counted():
    data = b"2024-03-01;100268;41131;Despesas com eventos;20925,48;31137,76\n" * 100_000
    plain = min(timeit.repeat(lambda: data.count(b'"'), number=1, repeat=5))
    assert min(timeit.repeat(lambda: ends_inside(data, ";", False), number=1, repeat=5)) < 30 * plain
