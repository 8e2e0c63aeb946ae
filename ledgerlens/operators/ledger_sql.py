"""Reference SQL (DuckDB) for the statement-line queries."""

from .rules_sql import (claims, data_file, ledger_amount_parsed, ledger_lines_cte, path_quarter, path_year,
                        registry_date, strip_ws)

NORMALIZE_AMOUNTS_SQL = f"""
SELECT source_path, line_no, vl_saldo_final AS raw,
       coalesce({ledger_amount_parsed('vl_saldo_final')}, CAST(0 AS DECIMAL(18,5))) AS value,
       {ledger_amount_parsed('vl_saldo_final')} IS NOT NULL AS readable
FROM (SELECT DISTINCT ON (source_path, line_no) source_path, line_no, vl_saldo_final FROM ledger_lines)
"""

PERIOD_FROM_PATH_SQL = f"""
SELECT source_path, {path_year('source_path')} AS ano, {path_quarter('source_path')} AS trimestre,
       CASE WHEN {path_year('source_path')} IS NOT NULL
            THEN CAST({path_quarter('source_path')} AS VARCHAR) || 'T' || CAST({path_year('source_path')} AS VARCHAR)
       END AS label
FROM (SELECT DISTINCT source_path FROM ledger_lines)
"""

CLAIMS_FILTER_SQL = f"SELECT * FROM ledger_lines WHERE {claims('descricao')}"

QUARTERLY_TOTALS_SQL = f"""
WITH l AS ({ledger_lines_cte()})
SELECT reg_ans, ano, trimestre, CAST(sum(valor) AS DECIMAL(18,5)) AS valor_despesas, CAST(count(*) AS BIGINT) AS lines
FROM l GROUP BY reg_ans, ano, trimestre
"""

_CANON = """
canon AS (
  SELECT cnpj, razao_social FROM (
    SELECT cnpj, razao_social, row_number() OVER (PARTITION BY cnpj ORDER BY (dt IS NULL) DESC, dt DESC,
                                                  registro_operadora DESC NULLS LAST, razao_social DESC) AS rn
    FROM (SELECT cnpj, razao_social, registro_operadora, {date} AS dt FROM operator_registry
          WHERE cnpj IS NOT NULL AND razao_social IS NOT NULL AND {name_trim} <> '')) WHERE rn = 1)
"""


def _canon() -> str:
    return _CANON.format(date=registry_date("data_registro_ans"), name_trim=strip_ws("razao_social"))


CONSOLIDATE_QUARTERS_SQL = f"""
WITH e AS (SELECT DISTINCT {path_year('source_path')} AS ano, {path_quarter('source_path')} AS trimestre
           FROM ledger_lines WHERE {data_file('source_path')} AND {path_year('source_path')} IS NOT NULL),
p AS (SELECT * FROM e ORDER BY ano DESC, trimestre DESC LIMIT 3),
l AS ({ledger_lines_cte()}),
t AS (SELECT reg_ans, ano, trimestre, CAST(sum(valor) AS DECIMAL(18,5)) AS valor_despesas
      FROM l JOIN p USING (ano, trimestre) GROUP BY reg_ans, ano, trimestre),
j AS (SELECT r.cnpj, r.razao_social, t.trimestre, t.ano, t.valor_despesas
      FROM t LEFT JOIN operator_registry r ON r.registro_operadora = t.reg_ans),
{_canon()}
SELECT j.cnpj, coalesce(canon.razao_social, j.razao_social) AS razao_social, j.trimestre, j.ano, j.valor_despesas
FROM j LEFT JOIN canon ON canon.cnpj = j.cnpj
"""

_LATE = ("file_modified_at >= CAST(make_date(ano, (trimestre - 1) * 3 + 1, 1) + INTERVAL 7 MONTH AS TIMESTAMPTZ)")

LATE_RESTATEMENTS_SQL = f"""
WITH l AS ({ledger_lines_cte()}),
g AS (SELECT reg_ans, ano, trimestre,
             CAST(coalesce(sum(CASE WHEN NOT ({_LATE}) THEN valor END), 0) AS DECIMAL(18,5)) AS valor_on_time,
             CAST(sum(valor) AS DECIMAL(18,5)) AS valor_total,
             CAST(count(*) FILTER (WHERE {_LATE}) AS BIGINT) AS late_lines
      FROM l GROUP BY reg_ans, ano, trimestre)
SELECT * FROM g WHERE late_lines > 0
"""

LATE_FILES_SQL = f"""
WITH f AS (SELECT source_path, max(file_modified_at) AS file_modified_at, CAST(count(DISTINCT line_no) AS BIGINT) AS lines
           FROM ledger_lines GROUP BY source_path),
p AS (SELECT *, {path_year('source_path')} AS ano, {path_quarter('source_path')} AS trimestre FROM f),
t AS (SELECT *, CAST(make_date(ano, (trimestre - 1) * 3 + 1, 1) + INTERVAL 7 MONTH AS TIMESTAMPTZ) AS th
      FROM p WHERE ano IS NOT NULL)
SELECT source_path, ano, trimestre, file_modified_at, lines,
       CAST(floor((epoch_us(file_modified_at) - epoch_us(th)) / 86400000000.0) AS INTEGER) AS days_late
FROM t WHERE file_modified_at >= th
"""

DUPLICATE_LINES_SQL = """
SELECT source_path, line_no, CAST(count(*) AS BIGINT) AS copies FROM ledger_lines
GROUP BY source_path, line_no HAVING count(*) > 1
"""

FILES_WITH_CLAIMS_SQL = f"""
SELECT source_path, CAST(count(DISTINCT line_no) AS BIGINT) AS claims_lines
FROM ledger_lines WHERE {claims('descricao')} GROUP BY source_path
"""

UNMATCHED_REGISTRATIONS_SQL = f"""
WITH l AS ({ledger_lines_cte()})
SELECT reg_ans, CAST(count(*) AS BIGINT) AS claims_lines, CAST(count(DISTINCT (ano, trimestre)) AS BIGINT) AS periods
FROM l WHERE reg_ans IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM operator_registry r WHERE r.registro_operadora = l.reg_ans)
GROUP BY reg_ans
"""

# The totals stream's final table is defined to equal the batch totals.
STREAM_QUARTERLY_TOTALS_SQL = QUARTERLY_TOTALS_SQL
