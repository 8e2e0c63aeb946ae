"""Column lists and schemas of the inputs, stage frames and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The registry file's twenty columns, in file order.
REGISTRY_COLUMNS = [
    "registro_operadora", "cnpj", "razao_social", "nome_fantasia", "modalidade", "logradouro", "numero",
    "complemento", "bairro", "cidade", "uf", "cep", "ddd", "telefone", "fax", "endereco_eletronico",
    "representante", "cargo_representante", "regiao_de_comercializacao", "data_registro_ans",
]

# The operator dimension: cnpj first, then the remaining registry columns.
OPERATOR_COLUMNS = ["cnpj"] + [c for c in REGISTRY_COLUMNS if c != "cnpj"]

EXPENSE_COLUMNS = ["cnpj", "razao_social", "trimestre", "ano", "valor_despesas"]
SUMMARY_COLUMNS = ["razao_social", "uf", "total_despesas", "media_despesas", "desvio_padrao_despesas"]
SUMMARY_MEASURES = ["total_despesas", "media_despesas", "desvio_padrao_despesas"]

REGISTRY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REGISTRY_COLUMNS])

OPERATOR_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c == "data_registro_ans" else T.StringType()) for c in OPERATOR_COLUMNS]
)

EXPENSE_SCHEMA = T.StructType([
    T.StructField("cnpj", T.StringType()),
    T.StructField("razao_social", T.StringType()),
    T.StructField("trimestre", T.IntegerType()),
    T.StructField("ano", T.IntegerType()),
    T.StructField("valor_despesas", T.DecimalType(18, 5)),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("razao_social", T.StringType()),
    T.StructField("uf", T.StringType()),
    T.StructField("total_despesas", T.DecimalType(18, 5)),
    T.StructField("media_despesas", T.DecimalType(18, 5)),
    T.StructField("desvio_padrao_despesas", T.DecimalType(18, 5)),
])

LEDGER_LINE_SCHEMA = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("file_modified_at", T.TimestampType()),
    T.StructField("data", T.StringType()),
    T.StructField("reg_ans", T.StringType()),
    T.StructField("cd_conta_contabil", T.StringType()),
    T.StructField("descricao", T.StringType()),
    T.StructField("vl_saldo_inicial", T.StringType()),
    T.StructField("vl_saldo_final", T.StringType()),
])

# Statement lines read out of raw files, tagged with path and period.
STATEMENT_SCHEMA = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("ano", T.IntegerType()),
    T.StructField("trimestre", T.IntegerType()),
    T.StructField("reg_ans", T.StringType()),
    T.StructField("descricao", T.StringType()),
    T.StructField("vl_saldo_final", T.DecimalType(18, 5)),
])

EXPENSE_BATCH_COLUMNS = ["cnpj", "razao_social", "trimestre", "ano", "valor_despesas", "batch_id", "loaded_at"]
SUMMARY_BATCH_COLUMNS = ["razao_social", "uf", "total_despesas", "media_despesas", "desvio_padrao_despesas",
                         "batch_id", "loaded_at"]
