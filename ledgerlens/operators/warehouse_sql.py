"""Reference SQL (DuckDB) for the gates, audits and merges of the warehouse load."""

from ..schemas import OPERATOR_COLUMNS
from .registry_sql import _BEST_DATED
from .rules_sql import digits, loader_amount, loader_charset

_NAME = "trim(razao_social, ' ')"
_SHAPE = (f"length({digits('cnpj')}) = 14 AND {_NAME} <> '' AND regexp_full_match(trimestre, '[1-4]') "
          f"AND regexp_full_match(ano, '[0-9]{{4}}') AND {loader_charset('valor_despesas')}")

_GATE_COLS = (f"batch_id, {digits('cnpj')} AS cnpj, {_NAME} AS razao_social, TRY_CAST(trimestre AS INTEGER) AS trimestre, "
              f"TRY_CAST(ano AS INTEGER) AS ano, {loader_amount('valor_despesas')} AS valor_despesas")

_EXPENSE_GATE = f"SELECT {_GATE_COLS} FROM expense_batches WHERE {_SHAPE} AND {loader_amount('valor_despesas')} > 0"

EXPENSE_GATE_SQL = _EXPENSE_GATE

_MEASURES = ("total_despesas", "media_despesas", "desvio_padrao_despesas")
_SUM_SHAPE = (f"{_NAME} <> '' AND length(trim(uf, ' ')) = 2 AND "
              + " AND ".join(loader_charset(m) for m in _MEASURES))
_SUM_COLS = (f"batch_id, {_NAME} AS razao_social, upper(trim(uf, ' ')) AS uf, "
             + ", ".join(f"{loader_amount(m)} AS {m}" for m in _MEASURES))
_SUM_RANGE = (f"{loader_amount('total_despesas')} > 0 AND {loader_amount('media_despesas')} > 0 "
              f"AND {loader_amount('desvio_padrao_despesas')} >= 0")
_AGGREGATE_GATE = f"SELECT {_SUM_COLS} FROM summary_batches WHERE {_SUM_SHAPE} AND {_SUM_RANGE}"

AGGREGATE_GATE_SQL = _AGGREGATE_GATE

DUPLICATE_KEY_REPORT_SQL = f"""
WITH g AS ({_EXPENSE_GATE})
SELECT batch_id, cnpj, ano, trimestre, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (razao_social, valor_despesas)) AS BIGINT) AS distinct_values
FROM g GROUP BY batch_id, cnpj, ano, trimestre HAVING count(*) > 1
"""

EXPENSE_RESTATEMENTS_SQL = f"""
WITH g AS ({_EXPENSE_GATE}),
o AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, cnpj, ano, trimestre) AS n FROM g) WHERE n = 1),
l AS (SELECT *, lag(batch_id) OVER w AS previous_batch_id, lag(valor_despesas) OVER w AS previous_valor
      FROM o WINDOW w AS (PARTITION BY cnpj, ano, trimestre ORDER BY batch_id))
SELECT batch_id, cnpj, ano, trimestre, previous_batch_id, previous_valor, valor_despesas
FROM l WHERE previous_batch_id IS NOT NULL AND previous_valor <> valor_despesas
"""

_DIM_RULES = {
    "cep_format": "cep IS NOT NULL AND NOT regexp_full_match(cep, '[0-9]{8}')",
    "ddd_format": "ddd IS NOT NULL AND NOT regexp_full_match(ddd, '[0-9]{2}')",
    "uf_format": "uf IS NOT NULL AND NOT regexp_full_match(uf, '[A-Z]{2}')",
    "registro_format": "registro_operadora IS NOT NULL AND NOT regexp_full_match(registro_operadora, '[0-9]+')",
}

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH dim AS {_BEST_DATED},
f AS (SELECT *, count(*) OVER (PARTITION BY batch_id, cnpj, ano, trimestre) AS n FROM ({_EXPENSE_GATE})),
s AS (SELECT *, count(*) OVER (PARTITION BY batch_id, razao_social, uf) AS n FROM ({_AGGREGATE_GATE})),
c AS (
  {' UNION ALL '.join(f"SELECT 'operators' AS table_name, '{k}' AS rule, count(*) FILTER (WHERE {v}) AS rows FROM dim"
                      for k, v in _DIM_RULES.items())}
  UNION ALL SELECT 'expenses', 'ano_range', count(*) FILTER (WHERE ano < 2000 OR ano > 2100) FROM f
  UNION ALL SELECT 'expenses', 'orphan_cnpj', count(*) FILTER (WHERE cnpj NOT IN (SELECT cnpj FROM stored_operators
                                                                                  WHERE cnpj IS NOT NULL)) FROM f
  UNION ALL SELECT 'expenses', 'duplicate_key', count(*) FILTER (WHERE n > 1) FROM f
  UNION ALL SELECT 'summaries', 'uf_format', count(*) FILTER (WHERE NOT regexp_full_match(uf, '[A-Z]{{2}}')) FROM s
  UNION ALL SELECT 'summaries', 'duplicate_key', count(*) FILTER (WHERE n > 1) FROM s)
SELECT table_name, rule, CAST(rows AS BIGINT) AS rows FROM c WHERE rows > 0
"""

_DIM_OK = " AND ".join(f"NOT ({v})" for v in _DIM_RULES.values())
_TAKE_NEW = ("(o.cnpj IS NULL OR (n.cnpj IS NOT NULL AND n.data_registro_ans IS NOT NULL AND "
             "(o.data_registro_ans IS NULL OR o.data_registro_ans <= n.data_registro_ans)))")

_MERGED_DIM = f"""
(SELECT {', '.join(f'CASE WHEN {_TAKE_NEW} THEN n.{c} ELSE o.{c} END AS {c}' for c in OPERATOR_COLUMNS)}
 FROM stored_operators o FULL OUTER JOIN (SELECT * FROM {_BEST_DATED} WHERE {_DIM_OK}) n ON o.cnpj = n.cnpj)
"""

LOAD_REGISTRY_SQL = f"SELECT * FROM {_MERGED_DIM}"


def _load_expenses(dimension: str) -> str:
    return f"""
WITH g AS (SELECT {_GATE_COLS} FROM expense_batches
           WHERE {_SHAPE} AND ({loader_amount('valor_despesas')} IS NULL OR {loader_amount('valor_despesas')} > 0)),
d AS (SELECT *, count(*) FILTER (WHERE valor_despesas IS NOT NULL)
                  OVER (PARTITION BY batch_id, cnpj, ano, trimestre) AS n FROM g),
a AS (SELECT * FROM d WHERE valor_despesas IS NOT NULL AND ano BETWEEN 2000 AND 2100 AND n = 1
        AND cnpj IN (SELECT cnpj FROM {dimension} WHERE cnpj IS NOT NULL)),
u AS (SELECT cnpj, ano, trimestre, razao_social, valor_despesas, CAST(-9223372036854775808 AS BIGINT) AS batch_id
      FROM stored_expenses
      UNION ALL SELECT cnpj, ano, trimestre, razao_social, valor_despesas, batch_id FROM a),
w AS (SELECT *, row_number() OVER (PARTITION BY cnpj, ano, trimestre ORDER BY batch_id DESC) AS rn FROM u)
SELECT cnpj, razao_social, trimestre, ano, valor_despesas FROM w WHERE rn = 1
"""


LOAD_EXPENSES_SQL = _load_expenses("stored_operators")

WAREHOUSE_LOAD_SQL = _load_expenses(_MERGED_DIM)

LOAD_AGGREGATES_SQL = f"""
WITH g AS (SELECT {_SUM_COLS} FROM summary_batches
           WHERE {_SUM_SHAPE} AND (({' AND '.join(f"{loader_amount(m)} IS NOT NULL" for m in _MEASURES)} AND {_SUM_RANGE})
                                   OR NOT ({' AND '.join(f"{loader_amount(m)} IS NOT NULL" for m in _MEASURES)}))),
r AS (SELECT *, total_despesas IS NOT NULL AND media_despesas IS NOT NULL AND desvio_padrao_despesas IS NOT NULL AS ok
      FROM g),
d AS (SELECT *, count(*) FILTER (WHERE ok) OVER (PARTITION BY batch_id, razao_social, uf) AS n FROM r),
a AS (SELECT * FROM d WHERE ok AND regexp_full_match(uf, '[A-Z]{{2}}') AND n = 1),
u AS (SELECT razao_social, uf, total_despesas, media_despesas, desvio_padrao_despesas,
             CAST(-9223372036854775808 AS BIGINT) AS batch_id FROM stored_summaries
      UNION ALL SELECT razao_social, uf, total_despesas, media_despesas, desvio_padrao_despesas, batch_id FROM a),
w AS (SELECT *, row_number() OVER (PARTITION BY razao_social, uf ORDER BY batch_id DESC) AS rn FROM u)
SELECT razao_social, uf, total_despesas, media_despesas, desvio_padrao_despesas FROM w WHERE rn = 1
"""

TABLE_STORE_SQL = """
SELECT cnpj, razao_social, trimestre, ano, valor_despesas FROM stored_expenses WHERE ano = 2025 AND trimestre = 4
"""

# Applying runs as they arrive gives the same fact table as loading them all at once.
STREAM_EXPENSE_LOADS_SQL = LOAD_EXPENSES_SQL

LOAD_OUTLIERS_SQL = f"""
WITH g AS (SELECT *, row_number() OVER () AS n FROM ({_EXPENSE_GATE})),
t AS (SELECT g.n, count(*) AS vizinhos, median(CAST(s.valor_despesas AS DOUBLE)) AS valor_tipico
      FROM g JOIN stored_expenses s ON s.cnpj = g.cnpj AND abs(4 * s.ano + s.trimestre - 4 * g.ano - g.trimestre) <= 4
      GROUP BY g.n)
SELECT batch_id, cnpj, ano, trimestre, valor_despesas, coalesce(vizinhos, 0) AS vizinhos, valor_tipico,
       CAST(valor_despesas AS DOUBLE) / nullif(valor_tipico, 0) AS razao
FROM g LEFT JOIN t ON t.n = g.n
"""
