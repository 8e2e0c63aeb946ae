"""The column rules written as DuckDB SQL expressions, for the reference SQL of the queries.

Each function returns SQL text for one expression over the given column expression.
"""

from __future__ import annotations

from ..functions.ids import CNPJ_WEIGHTS_FIRST, CNPJ_WEIGHTS_SECOND

# White space of any kind, as a character class (Unicode white space plus U+001C..U+001F).
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def blank_null(x: str) -> str:
    return f"nullif({x}, '')"


def digits(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '', 'g')"


def loader_text(x: str) -> str:
    return f"nullif(trim({x}, ' '), '')"


def _comma_point(t: str) -> str:
    return f"(CASE WHEN contains({t}, ',') THEN replace(replace({t}, '.', ''), ',', '.') ELSE {t} END)"


def ledger_amount_parsed(x: str) -> str:
    t = _comma_point(strip_ws(x))
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,5)) END)")


def ledger_amount(x: str) -> str:
    return f"coalesce({ledger_amount_parsed(x)}, CAST(0 AS DECIMAL(18,5)))"


def loader_amount(x: str) -> str:
    t = _comma_point(x)
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9.,-]+') AND regexp_full_match({t}, "
            f"'-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DECIMAL(18,5)) END)")


def loader_charset(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[0-9.,-]+'), false)"


def registry_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)")


def _check(d: str, weights: tuple[int, ...]) -> str:
    s = " + ".join(f"CAST(substr({d}, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(weights))
    return f"(CASE WHEN ({s}) % 11 < 2 THEN 0 ELSE 11 - ({s}) % 11 END)"


def cnpj_valid(d: str) -> str:
    """``d`` is already digits-only."""
    return (f"coalesce(CASE WHEN length({d}) = 14 AND NOT regexp_full_match({d}, '(0{{14}}|1{{14}}|2{{14}}|3{{14}}|"
            f"4{{14}}|5{{14}}|6{{14}}|7{{14}}|8{{14}}|9{{14}})') THEN "
            f"{_check(d, CNPJ_WEIGHTS_FIRST)} = CAST(substr({d}, 13, 1) AS INTEGER) AND "
            f"{_check(d, CNPJ_WEIGHTS_SECOND)} = CAST(substr({d}, 14, 1) AS INTEGER) ELSE false END, false)")


_TOKEN = "(?i)^(?:.*/)?[^/]*?([1-4])T([0-9]{4})"


def path_year(p: str) -> str:
    return f"CAST(nullif(regexp_extract({p}, '{_TOKEN}', 2), '') AS INTEGER)"


def path_quarter(p: str) -> str:
    return f"CAST(nullif(regexp_extract({p}, '{_TOKEN}', 1), '') AS INTEGER)"


def data_file(p: str) -> str:
    return f"coalesce(regexp_matches({p}, '(?i)\\.(csv|txt|xlsx)$'), false)"


def claims(d: str) -> str:
    return (f"coalesce(contains(lower({d}), 'despesa') AND (contains(lower({d}), 'evento') "
            f"OR contains(lower({d}), 'sinistro')), false)")


def round2_ratio(num: str, den: str) -> str:
    """``num / den`` (decimals with at most five places) rounded half away from zero to 2 places, exactly."""
    n = f"CAST(round(CAST({num} AS DECIMAL(38,5)) * 100000) AS HUGEINT) * 100"
    d = f"CAST(round(CAST({den} AS DECIMAL(38,5)) * 100000) AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) / 100.0 END)")


def pct_change(new: str, old: str) -> str:
    return round2_ratio(f"(({new}) - ({old})) * 100", old)


def ledger_lines_cte(table: str = "ledger_lines") -> str:
    """Distinct claims lines of eligible files with trimmed key and parsed amount (CTE body)."""
    return (f"SELECT DISTINCT ON (source_path, line_no) source_path, line_no, file_modified_at, "
            f"{path_year('source_path')} AS ano, {path_quarter('source_path')} AS trimestre, "
            f"{blank_null(strip_ws('reg_ans'))} AS reg_ans, {ledger_amount('vl_saldo_final')} AS valor "
            f"FROM {table} WHERE {data_file('source_path')} AND {path_year('source_path')} IS NOT NULL "
            f"AND {claims('descricao')}")
