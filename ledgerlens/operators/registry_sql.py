"""Reference SQL (DuckDB) for the registry queries."""

from ..schemas import OPERATOR_COLUMNS, REGISTRY_COLUMNS
from .rules_sql import blank_null, cnpj_valid, digits, loader_text, registry_date, strip_ws

CNPJ_AUDIT_SQL = f"""
SELECT cnpj, {digits('cnpj')} AS digits, {cnpj_valid(digits('cnpj'))} AS valid
FROM (SELECT DISTINCT cnpj FROM operator_registry WHERE cnpj IS NOT NULL)
"""

NORMALIZE_DATES_SQL = f"""
SELECT raw, {registry_date('raw')} AS parsed
FROM (SELECT DISTINCT data_registro_ans AS raw FROM operator_registry WHERE data_registro_ans IS NOT NULL)
"""

NORMALIZE_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, raw, {digits('raw')} AS digits "
    f"FROM (SELECT DISTINCT {c} AS raw FROM operator_registry WHERE {c} IS NOT NULL)"
    for c in ("cnpj", "cep", "ddd"))

NORMALIZE_TEXT_SQL = (
    f"SELECT 'razao_social' AS column_name, raw, {blank_null(strip_ws('raw'))} AS clean "
    f"FROM (SELECT DISTINCT razao_social AS raw FROM operator_registry WHERE razao_social IS NOT NULL) UNION ALL "
    f"SELECT 'uf' AS column_name, raw, upper({blank_null(strip_ws('raw'))}) AS clean "
    f"FROM (SELECT DISTINCT uf AS raw FROM operator_registry WHERE uf IS NOT NULL)")


def _clean_select() -> str:
    cols = []
    for c in OPERATOR_COLUMNS:
        if c in ("cnpj", "cep", "ddd"):
            cols.append(f"{digits(c)} AS {c}")
        elif c == "uf":
            cols.append(f"upper({loader_text(c)}) AS uf")
        elif c == "data_registro_ans":
            cols.append(f"{registry_date(c)} AS data_registro_ans")
        else:
            cols.append(f"{loader_text(c)} AS {c}")
    return ", ".join(cols)


_CLEAN = f"(SELECT * FROM (SELECT {_clean_select()} FROM operator_registry) WHERE length(cnpj) = 14 AND razao_social IS NOT NULL)"

REGISTRY_CLEAN_SQL = f"SELECT * FROM {_CLEAN}"

_DATED_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in OPERATOR_COLUMNS
                        if c not in ("cnpj", "registro_operadora", "data_registro_ans"))

_BEST_DATED = f"""
(SELECT {', '.join(OPERATOR_COLUMNS)} FROM (
   SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY data_registro_ans DESC NULLS LAST,
                                registro_operadora DESC NULLS LAST, {_DATED_TIES}) AS rn FROM {_CLEAN})
 WHERE rn = 1)
"""

REGISTRY_LATEST_DATED_SQL = f"SELECT * FROM {_BEST_DATED}"

_RAW_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in REGISTRY_COLUMNS if c != "registro_operadora")

REGISTRY_LATEST_SQL = f"""
WITH r AS (SELECT *, {digits('cnpj')} AS d, {registry_date('data_registro_ans')} AS dt FROM operator_registry),
b AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY (dt IS NULL) DESC, dt DESC,
                                   registro_operadora DESC NULLS LAST, {_RAW_TIES}) AS rn
      FROM r WHERE d <> '')
SELECT d AS cnpj, nullif(registro_operadora, '') AS registro_operadora, nullif(razao_social, '') AS razao_social,
       nullif(modalidade, '') AS modalidade, nullif(uf, '') AS uf, dt AS data_registro_ans
FROM b WHERE rn = 1
"""

CANONICAL_NAME_SQL = f"""
WITH r AS (SELECT cnpj, razao_social, registro_operadora, {registry_date('data_registro_ans')} AS dt
           FROM operator_registry
           WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND {strip_ws('razao_social')} <> ''),
b AS (SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY (dt IS NULL) DESC, dt DESC,
                                   registro_operadora DESC NULLS LAST, razao_social DESC) AS rn FROM r)
SELECT cnpj, razao_social FROM b WHERE rn = 1
"""

REGISTRATION_CHANGES_SQL = f"""
WITH r AS (SELECT {digits('cnpj')} AS cnpj, {blank_null(strip_ws('registro_operadora'))} AS reg,
                  {blank_null(strip_ws('razao_social'))} AS name FROM operator_registry)
SELECT cnpj, CAST(count(DISTINCT reg) AS BIGINT) AS registrations, CAST(count(DISTINCT name) AS BIGINT) AS names,
       CAST(count(*) AS BIGINT) AS rows
FROM r WHERE cnpj <> '' AND reg IS NOT NULL GROUP BY cnpj HAVING count(DISTINCT reg) >= 2
"""
