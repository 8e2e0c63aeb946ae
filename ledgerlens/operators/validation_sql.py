"""Reference SQL (DuckDB) for validation, enrichment and the per-state summary of stage rows."""

from .registry_sql import REGISTRY_LATEST_SQL
from .rules_sql import cnpj_valid, digits, ledger_amount, strip_ws

_VALIDATED = f"""
validated AS (
  SELECT batch_id, cnpj, razao_social, trimestre, ano, valor_despesas, motivo, motivo IS NULL AS valid FROM (
    SELECT *, nullif(concat_ws(';',
        CASE WHEN NOT {cnpj_valid('cnpj')} THEN 'CNPJ_INVALIDO' END,
        CASE WHEN razao_social IS NULL OR {strip_ws('razao_social')} = '' THEN 'RAZAO_SOCIAL_VAZIA' END,
        CASE WHEN NOT ({ledger_amount('valor_despesas')} > 0) THEN 'VALOR_NAO_POSITIVO' END), '') AS motivo
    FROM (SELECT batch_id, coalesce({digits('cnpj')}, '') AS cnpj, razao_social, trimestre, ano, valor_despesas
          FROM expense_batches)))
"""

VALIDATE_CONSOLIDATED_SQL = f"WITH {_VALIDATED} SELECT * FROM validated"

VALIDATION_REASONS_SQL = f"""
WITH {_VALIDATED}, codes AS (SELECT * FROM (VALUES ('CNPJ_INVALIDO'), ('RAZAO_SOCIAL_VAZIA'), ('VALOR_NAO_POSITIVO')) v(motivo))
SELECT c.motivo, CAST((SELECT count(*) FROM validated v WHERE list_contains(string_split(v.motivo, ';'), c.motivo))
                      AS BIGINT) AS rows
FROM codes c
"""

_ENRICHED = f"""
{_VALIDATED}, latest AS ({REGISTRY_LATEST_SQL}),
enriched AS (
  SELECT v.batch_id, v.cnpj, v.razao_social, v.trimestre, v.ano, v.valor_despesas,
         l.registro_operadora AS registro_ans, l.modalidade, l.uf, l.data_registro_ans,
         l.registro_operadora IS NULL AS unmatched
  FROM validated v LEFT JOIN latest l ON l.cnpj = v.cnpj WHERE v.valid)
"""

ENRICH_VALIDATED_SQL = f"WITH {_ENRICHED} SELECT * FROM enriched"

AGGREGATE_OPERATOR_STATE_SQL = f"""
WITH {_ENRICHED},
r AS (SELECT {strip_ws('razao_social')} AS razao_social, {strip_ws('uf')} AS uf,
             {ledger_amount('valor_despesas')} AS v FROM enriched),
g AS (SELECT razao_social, uf, sum(v) AS t, avg(v) AS m, coalesce(stddev_pop(v), 0) AS s FROM r
      WHERE razao_social IS NOT NULL AND razao_social <> '' AND uf IS NOT NULL AND uf <> '' GROUP BY razao_social, uf)
SELECT razao_social, uf, CAST(t AS DOUBLE) AS total_despesas, CAST(m AS DOUBLE) AS media_despesas,
       CAST(s AS DOUBLE) AS desvio_padrao_despesas,
       CAST(row_number() OVER (ORDER BY t DESC, razao_social, uf) AS INTEGER) AS rank
FROM g
"""

QUALITY_COUNTS_SQL = f"""
WITH {_ENRICHED}
SELECT CAST((SELECT count(*) FROM expense_batches) AS BIGINT) AS input_rows,
       CAST((SELECT count(*) FROM validated WHERE valid) AS BIGINT) AS valid_rows,
       CAST((SELECT count(*) FROM validated WHERE NOT valid) AS BIGINT) AS rejected_rows,
       CAST((SELECT count(*) FROM enriched WHERE unmatched) AS BIGINT) AS unmatched_rows
"""

# The validation stream routes every row once, so its final output equals the batch split.
STREAM_VALIDATION_SPLIT_SQL = VALIDATE_CONSOLIDATED_SQL
