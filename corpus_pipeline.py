"""From crawled documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, folder)`` that returns a DataFrame: the documents
that it keeps, with their columns, or in the last stage the pieces of packed sequences.
``run`` applies the stages in turn to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.language import learn_languages
from ledgerlens.llm.mixing import mix_to_targets, take_mixture
from ledgerlens.llm.ngram_join import keep_one_of_each_class
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality_model import learn_quality
from ledgerlens.llm.queries import vocabulary_path
from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import read_table

#: Least probability of good quality with which a document stays.
LEAST_SCORE = 0.3
#: Share of tokens from documents without and, at most, with toxic passages.
TARGETS = {"civil": 0.98, "toxic": 0.02}


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the known languages."""
    language = learn_languages(docs)
    return docs.where(~language(F.col("text"))["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad ones."""
    score = learn_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(score(F.col("text"), F.col("n_chars").cast("double")) >= LEAST_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_class(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Use toxic documents less often, down to their target share of tokens; if they have less, keep all documents."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "civil")
    labelled = read_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))
    return take_mixture(docs, mix_to_targets(docs, labelled, TARGETS, at_most=["toxic"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens; one row per piece, with its token ids."""
    return pack_documents(docs, vocabulary_path(), capacity=2048)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_copies", drop_near_copies),
    ("mixture", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents of a folder.

    Each stage's result is written as Parquet below the shared work folder and read again, so
    a lost executor repeats one stage at most and no stage is computed twice.
    """
    docs = read_table(spark, folder, "documents")
    place = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{place}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
