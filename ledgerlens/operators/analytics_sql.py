"""Reference SQL (DuckDB) for the warehouse analytics, over tables registered as views by name."""

from .rules_sql import pct_change, round2_ratio, strip_ws

GROWTH_TOP5_SQL = f"""
WITH b AS (SELECT min(ano * 10 + trimestre) AS f, max(ano * 10 + trimestre) AS l FROM stored_expenses),
fi AS (SELECT cnpj, valor_despesas AS v FROM stored_expenses, b WHERE ano * 10 + trimestre = b.f AND valor_despesas > 0),
la AS (SELECT cnpj, razao_social, valor_despesas AS v FROM stored_expenses, b WHERE ano * 10 + trimestre = b.l),
g AS (SELECT la.cnpj, la.razao_social, fi.v AS vi, la.v AS vf, {pct_change('la.v', 'fi.v')} AS g
      FROM fi JOIN la ON fi.cnpj = la.cnpj)
SELECT CAST(row_number() OVER (ORDER BY g DESC, cnpj) AS INTEGER) AS rank, cnpj, razao_social,
       CAST(vi AS DOUBLE) AS valor_inicial, CAST(vf AS DOUBLE) AS valor_final, CAST(g AS DOUBLE) AS crescimento_percentual
FROM g ORDER BY g DESC, cnpj LIMIT 5
"""

STATE_TOP5_SQL = f"""
WITH s AS (SELECT uf, sum(total_despesas) AS t, count(*) AS n FROM stored_summaries WHERE uf IS NOT NULL GROUP BY uf)
SELECT CAST(row_number() OVER (ORDER BY t DESC, uf) AS INTEGER) AS rank, uf, CAST(t AS DOUBLE) AS total_despesas_uf,
       CAST({round2_ratio('t', 'n')} AS DOUBLE) AS media_por_operadora_uf
FROM s ORDER BY t DESC, uf LIMIT 5
"""

ABOVE_AVERAGE_COUNT_SQL = """
WITH p AS (SELECT DISTINCT ano, trimestre FROM stored_expenses ORDER BY ano DESC, trimestre DESC LIMIT 3),
r AS (SELECT e.* FROM stored_expenses e JOIN p USING (ano, trimestre)),
m AS (SELECT sum(valor_despesas) AS s, count(*) AS n FROM r),
h AS (SELECT cnpj FROM r, m WHERE r.valor_despesas * m.n > m.s GROUP BY cnpj HAVING count(*) >= 2)
SELECT CAST(count(*) AS BIGINT) AS operadoras_acima_media_2_de_3 FROM h
"""

GLOBAL_TOTALS_SQL = """
SELECT CAST(coalesce(sum(valor_despesas), 0) AS DOUBLE) AS total, CAST(coalesce(avg(valor_despesas), 0) AS DOUBLE) AS media
FROM stored_expenses
"""

_TOP = """
WITH t AS (SELECT e.cnpj, coalesce(o.razao_social, e.razao_social) AS razao_social, sum(e.valor_despesas) AS total
           FROM stored_expenses e LEFT JOIN stored_operators o ON e.cnpj = o.cnpj GROUP BY 1, 2),
k AS (SELECT CAST(row_number() OVER (ORDER BY total DESC, cnpj, razao_social) AS INTEGER) AS rank, cnpj, razao_social,
             CAST(total AS DOUBLE) AS total_despesas FROM t ORDER BY total DESC, cnpj, razao_social LIMIT 5)
"""

TOP_OPERATORS_SQL = _TOP + "SELECT * FROM k"

STATISTICS_SUMMARY_SQL = _TOP + """
SELECT (SELECT CAST(coalesce(sum(valor_despesas), 0) AS DOUBLE) FROM stored_expenses) AS total,
       (SELECT CAST(coalesce(avg(valor_despesas), 0) AS DOUBLE) FROM stored_expenses) AS media,
       coalesce((SELECT list({'cnpj': cnpj, 'razao_social': razao_social, 'total_despesas': total_despesas}
                             ORDER BY rank) FROM k), []) AS top_operadoras
"""

RANKED_AGGREGATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_despesas DESC, razao_social, uf) AS INTEGER) AS rank,
       razao_social, uf, total_despesas, media_despesas, desvio_padrao_despesas
FROM stored_summaries
"""

OPERATORS_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY razao_social, cnpj) AS INTEGER) AS pos, cnpj, razao_social, modalidade, uf
  FROM stored_operators) WHERE pos BETWEEN 21 AND 30
"""

PAGE_META_SQL = """
SELECT CAST(3 AS INTEGER) AS page, CAST(10 AS INTEGER) AS "limit", CAST(count(*) AS BIGINT) AS total,
       CAST(ceil(count(*) / 10.0) AS BIGINT) AS total_pages
FROM stored_operators
"""

OPERATOR_DETAIL_SQL = """
SELECT cnpj, registro_operadora, razao_social, nome_fantasia, modalidade, logradouro, numero, complemento, bairro,
       cidade, uf, cep, ddd, telefone, fax, endereco_eletronico, representante, cargo_representante,
       regiao_de_comercializacao, data_registro_ans
FROM stored_operators WHERE cnpj = '02000100000143'
"""

EXPENSE_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ano, trimestre) AS INTEGER) AS pos, ano, trimestre, valor_despesas
FROM stored_expenses WHERE cnpj = '02000100000143'
"""

OPERATOR_STATE_STATS_SQL = f"""
WITH r AS (SELECT {strip_ws('e.razao_social')} AS razao_social, o.uf, e.valor_despesas AS v
           FROM stored_expenses e JOIN stored_operators o ON e.cnpj = o.cnpj)
SELECT razao_social, uf, CAST(sum(v) AS DOUBLE) AS total_despesas, CAST(avg(v) AS DOUBLE) AS media_despesas,
       coalesce(stddev_pop(v), 0) AS desvio_padrao_despesas
FROM r WHERE uf IS NOT NULL AND razao_social IS NOT NULL AND razao_social <> '' GROUP BY razao_social, uf
"""

LATEST_PERIODS_SQL = """
WITH p AS (SELECT DISTINCT ano, trimestre FROM stored_expenses ORDER BY ano DESC, trimestre DESC LIMIT 3)
SELECT cnpj, razao_social, trimestre, ano, valor_despesas FROM stored_expenses JOIN p USING (ano, trimestre)
"""

OPERATOR_GROWTH_ALL_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY ano, trimestre) AS a,
                     row_number() OVER (PARTITION BY cnpj ORDER BY ano DESC, trimestre DESC) AS z,
                     count(*) OVER (PARTITION BY cnpj) AS n FROM stored_expenses)
SELECT f.cnpj, f.ano AS ano_inicial, f.trimestre AS trimestre_inicial, l.ano AS ano_final, l.trimestre AS trimestre_final,
       CAST(f.valor_despesas AS DOUBLE) AS valor_inicial, CAST(l.valor_despesas AS DOUBLE) AS valor_final,
       CAST(CASE WHEN f.n > 1 THEN {pct_change('l.valor_despesas', 'f.valor_despesas')} END AS DOUBLE)
         AS crescimento_percentual,
       CAST(f.n AS BIGINT) AS periods
FROM r f JOIN r l ON f.cnpj = l.cnpj AND f.a = 1 AND l.z = 1
"""

PERIOD_OVER_PERIOD_SQL = f"""
WITH r AS (SELECT cnpj, ano, trimestre, valor_despesas AS v,
                  lag(valor_despesas) OVER (PARTITION BY cnpj ORDER BY ano, trimestre) AS p FROM stored_expenses)
SELECT cnpj, ano, trimestre, CAST(v AS DOUBLE) AS valor_despesas, CAST(p AS DOUBLE) AS prev_valor,
       CAST({pct_change('v', 'p')} AS DOUBLE) AS change_pct
FROM r
"""

STATE_PERIOD_TOTALS_SQL = """
SELECT o.uf, e.ano, e.trimestre, CAST(sum(e.valor_despesas) AS DOUBLE) AS total_despesas,
       CAST(count(DISTINCT e.cnpj) AS BIGINT) AS operators
FROM stored_expenses e LEFT JOIN stored_operators o ON e.cnpj = o.cnpj GROUP BY 1, 2, 3
"""

ORPHAN_FACTS_SQL = """
SELECT e.cnpj, e.razao_social, e.trimestre, e.ano, e.valor_despesas
FROM stored_expenses e WHERE NOT EXISTS (SELECT 1 FROM stored_operators o WHERE o.cnpj = e.cnpj)
"""

FORMAT_MEASURES_SQL = """
SELECT razao_social, uf, CAST(total_despesas AS VARCHAR) AS total_text, CAST(media_despesas AS VARCHAR) AS media_text,
       CAST(desvio_padrao_despesas AS VARCHAR) AS desvio_text
FROM stored_summaries
"""


def _csv_field(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN '' WHEN regexp_matches({x}, '[,\"\\n\\r]') "
            f"THEN '\"' || replace({x}, '\"', '\"\"') || '\"' ELSE {x} END")


CSV_EXPORT_SQL = f"""
SELECT CAST(1 AS INTEGER) AS line_no,
       chr(65279) || 'RazaoSocial,UF,TotalDespesas,MediaDespesas,DesvioPadraoDespesas' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY total_despesas DESC, razao_social, uf) AS INTEGER),
       {_csv_field('razao_social')} || ',' || {_csv_field('uf')} || ',' || CAST(total_despesas AS VARCHAR) || ',' ||
       CAST(media_despesas AS VARCHAR) || ',' || CAST(desvio_padrao_despesas AS VARCHAR)
FROM stored_summaries
"""

PERIOD_GAPS_SQL = """
WITH s AS (SELECT cnpj, min(ano * 4 + trimestre - 1) AS lo, max(ano * 4 + trimestre - 1) AS hi
           FROM stored_expenses GROUP BY cnpj),
c AS (SELECT cnpj, unnest(range(lo, hi + 1)) AS i FROM s)
SELECT cnpj, CAST(i // 4 AS INTEGER) AS ano, CAST(i % 4 + 1 AS INTEGER) AS trimestre FROM c
WHERE NOT EXISTS (SELECT 1 FROM stored_expenses e WHERE e.cnpj = c.cnpj AND e.ano * 4 + e.trimestre - 1 = c.i)
"""
