"""The analytical answers as each past run left the tables.

A loaded row holds from its run until the next run that replaces it. Answers of all runs
follow from these spans in one pass, without loading the tables again for each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .analytics import percent_change
from .warehouse import EXPENSE_KEY, SUMMARY_KEY, expense_candidates, summary_candidates

#: The stored rows count as a run before all others.
_STORED = -(2 ** 63)


def _spans(stored: DataFrame, candidates: DataFrame, key: list[str], value: str) -> DataFrame:
    """Each value that a key ever had, with the run that set it (``since``) and the one that replaced it (``until``)."""
    loaded = candidates.where(F.col("reason").isNull()).select(*key, value, F.col("batch_id").cast("long").alias("since"))
    rows = stored.select(*key, value, F.lit(_STORED).cast("long").alias("since")).unionByName(loaded)
    # A window holds one key's rows, at most one for each run.
    return rows.withColumn("until", F.lead("since").over(Window.partitionBy(*key).orderBy("since")))


def _holds(run: Column) -> Column:
    return (run >= F.col("since")) & (F.col("until").isNull() | (run < F.col("until")))


def _top(rows: DataFrame, question: str, key: str, value: str, k: int) -> DataFrame:
    """The first ``k`` rows of each run by descending value, then key. Tasks keep ``k`` rows a run before the shuffle."""
    order = Window.partitionBy("run").orderBy(F.desc(value), key)
    return (rows.withColumn("posicao", F.row_number().over(order)).where(F.col("posicao") <= k)
            .select(F.col("run").alias("batch_id"), F.lit(question).alias("questao"), "posicao", F.col(key).alias("chave"),
                    F.col(value).cast("double").alias("valor")))


def _fact_answers(spans: DataFrame, runs: DataFrame, every_run: Column, k: int, periods: int, min_hits: int) -> DataFrame:
    # Of each run, only the oldest and the newest quarters matter. There is one row per quarter and run.
    quarters = spans.groupBy("ano", "trimestre").agg(F.min("since").alias("since"))
    of_run = Window.partitionBy("run")
    places = (quarters.withColumn("run", F.explode(F.filter(every_run, lambda r: r >= F.col("since"))))
              .withColumn("oldest", F.row_number().over(of_run.orderBy("ano", "trimestre")))
              .withColumn("newest", F.row_number().over(of_run.orderBy(F.desc("ano"), F.desc("trimestre"))))
              .where((F.col("oldest") == 1) | (F.col("newest") <= periods))
              .groupBy("ano", "trimestre").agg(F.collect_list(F.struct("run", "oldest", "newest")).alias("places")))
    facts = (spans.join(F.broadcast(places), ["ano", "trimestre"])
             .withColumn("place", F.explode(F.filter("places", lambda p: _holds(p["run"]))))
             .select("cnpj", "valor_despesas", "place.*"))
    recent, amount = F.col("newest") <= periods, F.col("valor_despesas")
    pooled = facts.where(recent).groupBy("run").agg(F.sum(amount).alias("total"), F.count("*").alias("n"))
    operators = facts.join(F.broadcast(pooled), "run").groupBy("run", "cnpj").agg(  # one row per run is sent out
        F.max(F.when(F.col("oldest") == 1, amount)).alias("first"), F.max(F.when(F.col("newest") == 1, amount)).alias("last"),
        F.count_if(recent & (amount * F.col("n") > F.col("total"))).alias("hits"))
    growth = (operators.where((F.col("first") > 0) & F.col("last").isNotNull())
              .withColumn("growth", percent_change(F.col("last"), F.col("first"))))
    above = operators.groupBy("run").agg(F.count_if(F.col("hits") >= min_hits).alias("n"))
    counted = runs.join(above, "run", "left").select(
        F.col("run").alias("batch_id"), F.lit("above_average_count").alias("questao"), F.lit(1).alias("posicao"),
        F.lit(None).cast("string").alias("chave"), F.coalesce("n", F.lit(0)).cast("double").alias("valor"))
    return _top(growth, "growth_top5", "cnpj", "growth", k).unionByName(counted)


def _state_answers(spans: DataFrame, every_run: Column, k: int) -> DataFrame:
    # A row adds its total when it starts to hold and takes it away when it ends, so sums per state and run are enough.
    total = F.col("total_despesas")
    changes = (spans.where(F.col("uf").isNotNull())
               .select("uf", F.inline(F.array(F.struct(F.col("since").alias("run"), total.alias("change")),
                                              F.struct(F.col("until").alias("run"), (-total).alias("change")))))
               .where(F.col("run").isNotNull()).groupBy("uf", "run").agg(F.sum("change").alias("change")))
    by_run = Window.partitionBy("uf").orderBy("run")
    sums = changes.select("uf", F.col("run").alias("since"), F.lead("run").over(by_run).alias("until"),
                          F.sum("change").over(by_run).alias("total"))
    return _top(sums.withColumn("run", F.explode(F.filter(every_run, _holds))), "state_top5", "uf", "total", k)


def answers_by_run(expense_batches: DataFrame, facts: DataFrame, operators: DataFrame, summary_batches: DataFrame,
                   summaries: DataFrame, k: int = 5, periods: int = 3, min_hits: int = 2) -> DataFrame:
    """``batch_id, questao, posicao, chave, valor``: the three answers after each run.

    They are those of ``growth_top5``, ``above_average_count`` and ``state_top5`` over the tables
    with all runs up to this one loaded. A run that only one input has leaves the other table as
    it was. Later runs never change the answers of earlier ones.
    """
    spark = facts.sparkSession
    runs = expense_batches.select("batch_id").union(summary_batches.select("batch_id")).where(F.col("batch_id").isNotNull())
    numbers = sorted(r[0] for r in runs.distinct().collect())  # one number per run
    every_run = F.lit(numbers).cast("array<bigint>")
    work_dir(spark)
    # Read three times; the copy saves repeating the gate and its joins.
    fact_spans = _spans(facts, expense_candidates(expense_batches, operators), EXPENSE_KEY, "valor_despesas").checkpoint()
    summary_spans = _spans(summaries, summary_candidates(summary_batches), SUMMARY_KEY, "total_despesas")
    run_rows = spark.createDataFrame([(n,) for n in numbers], "run long")
    return (_fact_answers(fact_spans, run_rows, every_run, k, periods, min_hits)
            .unionByName(_state_answers(summary_spans, every_run, k)))
