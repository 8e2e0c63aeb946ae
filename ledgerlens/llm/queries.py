"""Corpus operators applied to the tables of a folder, as functions of ``(spark, folder)``.

Each one runs its operator over a whole table with production settings and returns the
columns by which its result can be checked.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir
from ledgerlens.sources.tables import read_table

from .alignment import align_tokens, support_links
from .decision_list import judge_quality
from .fingerprints import compare_with_edits
from .hard_negatives import mine_hard_negatives
from .language import identify_languages
from .mixing import mix_to_targets
from .ngram_join import ngram_join
from .packing import pack_documents
from .quality_model import score_quality
from .sequence_files import read_documents, write_sequences
from .sharding import assign_shards
from .token_counts import count_tokens
from .url_rules import judge_urls, rule_table

#: Hosts and path starts that are always taken or never.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]

#: Shares of tokens wanted from good documents and, at most, from low-quality ones and ones with toxic passages.
DOMAIN_TARGETS = {"good": 0.95, "junk": 0.04, "toxic": 0.01}


def _hash_group(groups: int) -> Column:
    """A fixed group of each document, by which rows are held out from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % groups


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of the same source mixture, row counts at most one apart."""
    assigned = assign_shards(read_table(spark, folder, "documents"), shards=8)
    return assigned.select(F.col("key").alias("doc_id"), "size", F.col("crc").alias("text_crc32"),
                           F.lit("rows").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"), "source")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary_path(), limit=2048)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), vocabulary_path(), capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page's URL."""
    return judge_urls(read_table(spark, folder, "pages"), rule_table(spark, URL_RULES))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies and number of links of every document, at a 5-word Jaccard similarity of 0.8."""
    return ngram_join(read_table(spark, folder, "documents"), similarity=0.8, n=5)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the base test and the learned rules keep it."""
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def domain_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that junk and toxic tokens have their target shares, or less if scarce."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "good")
    labelled = read_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))
    return mix_to_targets(read_table(spark, folder, "documents"), labelled, DOMAIN_TARGETS,
                          at_most=["junk", "toxic"])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, learned without a fifth of them."""
    scores = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                           threshold=0.3, learn=_hash_group(5) != 0)
    return scores.select("doc_id", (_hash_group(5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned without a third of them."""
    found = identify_languages(read_table(spark, folder, "documents"), learn=_hash_group(3) != 1)
    return found.select("doc_id", (_hash_group(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return compare_with_edits(read_table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of one of pieces line up in every document."""
    aligned = align_tokens(read_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"),
                           vocabulary_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return support_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def sequence_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to files of 2048-token sequences and read back, with a checksum of their ids."""
    place = new_run_dir(spark, "sequences")
    write_sequences(read_table(spark, folder, "documents"), place, vocabulary_path(), length=2048)
    return read_documents(spark, place).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector and each of its five positives, the three hardest negatives.

    Every seventh vector counts under the next label, so that labels and clusters don't coincide.
    """
    number = F.col("vec_id")
    label = F.when(number % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").withColumn("label", label)
    return mine_hard_negatives(rows, number % 50 == 0)
