"""Proposals for stage rows that were rejected over a bad CNPJ.

The registry tells the right number in two ways: by the operator's name, and by a number
that one slip of the keyboard turns into the rejected one. Slips are undone first, and only
results with right check digits, about one in a hundred, are looked up in the registry. So no
number is compared with more than a few others, however long the registry is.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import cnpj_digits_valid, digits_only
from ..functions.headers import norm_key
from ..session import ship_package, work_dir
from .validation import CNPJ_INVALID, STAGE_COLUMNS, validate_consolidated


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Names without case, accents and punctuation."""
    return names.map(norm_key)


def slips_undone(number: Column) -> Column:
    """All numbers of 14 digits that one slip turns into ``number``.

    A slip changes, loses or adds one digit, or swaps two neighbours. Numbers more than one
    digit too short or too long have none.
    """
    digits = F.array(*map(F.lit, "0123456789"))

    def at_each_place(last: int, made) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(last)), made)

    def before(place: Column) -> Column:
        return F.substring(number, F.lit(1), place - 1)

    def after(place: Column) -> Column:
        return F.substring(number, place + 1, F.lit(15))

    changed = F.flatten(at_each_place(14, lambda p: F.transform(digits, lambda d: F.concat(before(p), d, after(p)))))
    swapped = at_each_place(13, lambda p: F.concat(before(p), F.substring(number, p + 1, F.lit(1)),
                                                   F.substring(number, p, F.lit(1)), after(p + 1)))
    lost = F.flatten(at_each_place(14, lambda p: F.transform(digits, lambda d: F.concat(before(p), d, after(p - 1)))))
    added = at_each_place(15, lambda p: F.concat(before(p), after(p)))
    length = F.length(number)
    return F.array_distinct(F.when(length == 14, F.concat(changed, swapped)).when(length == 13, lost).when(length == 15, added))


def propose_numbers(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Stage rows rejected over their CNPJ, with ``cnpj_proposto`` and the ``evidencia`` for it.

    A number that fits by name and by digits (``ambos``) beats one that fits by name (``nome``),
    which beats one that fits by digits (``digitos``). Where several fit equally well, none is
    proposed. A missing name, or one without letters and digits, fits no name. Repeated rows
    are kept and get the same proposal.

    Each pair of number and name is looked up once; these pairs and the registry's are read several times, so they are kept. Names are counted per key before they are
    joined, so a name that many registrations share adds one row.
    """
    ship_package(rows.sparkSession)
    work_dir(rows.sparkSession)
    name = F.coalesce("razao_social", F.lit(""))
    rejected = validate_consolidated(rows).where(F.array_contains(F.split("motivo", ";"), CNPJ_INVALID)).select(*STAGE_COLUMNS)
    asked = rejected.select("cnpj", name.alias("name")).distinct().withColumn("key", name_key("name")).checkpoint()
    known = (registry.select(digits_only("cnpj").alias("found"), name.alias("name")).where(cnpj_digits_valid(F.col("found")))
             .distinct().select("found", name_key("name").alias("key")).distinct().checkpoint())

    def only(frame: DataFrame, by: list[str], kind: str) -> DataFrame:
        """How many numbers fit, and one of them."""
        return frame.groupBy(*by).agg(F.struct(F.count("*").alias("n"), F.min("found").alias("found")).alias(kind))

    near = (asked.select("cnpj").distinct().withColumn("found", F.explode(slips_undone(F.col("cnpj"))))
            .where(cnpj_digits_valid(F.col("found"))).join(known.select("found").distinct(), "found"))
    named = known.where(F.col("key") != "")
    both = asked.join(near, "cnpj").join(named, ["found", "key"])
    best = F.coalesce(*(F.when(F.col(kind).isNotNull(), F.struct(f"{kind}.*", F.lit(kind).alias("kind")))
                        for kind in ("ambos", "nome", "digitos")))
    answers = (asked.join(only(both, ["cnpj", "name"], "ambos"), ["cnpj", "name"], "left")
               .join(only(named, ["key"], "nome"), "key", "left").join(only(near, ["cnpj"], "digitos"), "cnpj", "left")
               .select("cnpj", "name", best.alias("best")).where("best.n = 1"))
    return (rejected.withColumn("name", name).join(answers, ["cnpj", "name"], "left")
            .select(*STAGE_COLUMNS, F.col("best.found").alias("cnpj_proposto"), F.col("best.kind").alias("evidencia")))
