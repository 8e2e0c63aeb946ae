"""Which tokens of two vocabularies stand for the same bytes.

Both vocabularies cut a text into tokens. Where a token of each ends at the same byte, the
text is cut into groups, and the two tokens that end there are linked. How often two tokens
are linked in the whole corpus tells how well they match.

The work runs on Arrow columns. Token lists are flattened with the number of their parent, sums
of byte lengths that start anew in each parent give the byte at which a token ends, and a hash
join on parent and end finds the links. Tasks count links per pair of tokens; Spark adds the
counts up. Texts repeat their words, so each task does this for the different words of some
megabytes of text and puts documents together from the results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.session import new_run_dir, ship_package

from .token_counts import printable_bytes, share_file

#: Bytes of text that are aligned together; a longer document is aligned alone.
BYTES_TOGETHER = 1 << 20
#: Words that are encoded as one text.
_JOINED = 1_000
#: Links that are counted or looked up together.
LINKS_TOGETHER = 500_000
_SPACE = "▁"
# White space as vocabularies see it, which is without Python's information separators.
_WHITE, _INK, _BREAK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]", r"[^\S \x1c-\x1f]"
#: A text cut before each run of white space that begins with a space: no token crosses these cuts.
WORDS = re.compile(f" {_WHITE}*{_INK}*(?:{_BREAK}{_WHITE}*{_INK}*)*")


class _Tokens:
    """Tokens of a column of words: flat, with the word each belongs to and the byte at which it ends there."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, symbols: pa.Array):
        self.offsets = pa.array(np.concatenate([[0], counts.cumsum()]).astype(np.int32))
        words = pa.ListArray.from_arrays(self.offsets, pa.array(ids))
        self.ids, self.word = pc.list_flatten(words), pc.list_parent_indices(words).cast(pa.int64())
        self.symbols = symbols.take(self.ids)
        # A running sum over all tokens, less its value before the word, starts anew in each word.
        running = pa.concat_arrays([pa.array([0], pa.int64()),
                                    pc.cumulative_sum(pc.binary_length(self.symbols).cast(pa.int64()))])
        self.end = pc.subtract(running.slice(1), running.take(self.offsets.slice(0, len(counts))).take(self.word))

    def spelled(self) -> pa.Array:
        """The bytes of each word's tokens, joined."""
        return pc.binary_join(pa.ListArray.from_arrays(self.offsets, self.symbols), b"")

    def ends(self, name: str) -> pa.Table:
        """The place of each token under a key of its word and end."""
        key = pc.add(pc.shift_left(self.word, pa.scalar(32, pa.int64())), self.end)
        return pa.table({"end": key, name: pa.array(np.arange(len(self.ids)))})

    def grouped(self, lasts: np.ndarray) -> pa.Array:
        """The tokens of each group as text; ``lasts`` has the place of each group's last token."""
        firsts = pa.array(np.concatenate([[0], lasts + 1]).astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(firsts, self.ids.cast(pa.string())), ",")


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists and the length of each."""
    counts = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    return np.fromiter(chain.from_iterable(lists), dtype=np.int32, count=int(counts.sum())), counts


class Aligner:
    """Aligns a byte-level vocabulary (a file for ``tokenizers``) with one of pieces (a ``sentencepiece`` model)."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        self.left = Tokenizer.from_file(byte_vocabulary)
        self.left.encode_special_tokens = True  # their strings in a text are plain text
        self.right = SentencePieceProcessor(model_file=piece_vocabulary)
        code = {c: b for b, c in enumerate(printable_bytes())}
        numbers = self.left.get_vocab()
        symbols = [b""] * (max(numbers.values()) + 1)
        for token, number in numbers.items():
            symbols[number] = bytes(code[c] for c in token) if all(c in code for c in token) else token.encode()
        self.left_symbols = pa.array(symbols, pa.binary())
        self.left_lengths = np.fromiter(map(len, symbols), dtype=np.int64, count=len(symbols))
        pieces = [(self.right.id_to_piece(i), self.right.is_byte(i)) for i in range(self.right.get_piece_size())]
        if any(_SPACE in piece.lstrip(_SPACE) for piece, _ in pieces):
            raise ValueError("a piece of the vocabulary goes on after a space, so texts can't be cut at spaces")
        self.right_symbols = pa.array([bytes([int(piece[3:-1], 16)]) if is_byte else piece.replace(_SPACE, " ").encode()
                                       for piece, is_byte in pieces], pa.binary())
        self.space = [self.right.piece_to_id(_SPACE)]

    def _left_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token numbers of all words and how many each has.

        Words are encoded many at a time, as one text, and told apart by their bytes.
        """
        flat, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for start in range(0, len(words), _JOINED):
            part = words[start : start + _JOINED]
            ids = np.array(self.left.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, dtype=np.int32)
            reached = self.left_lengths[ids].cumsum()
            ends = np.fromiter((len(word.encode()) for word in part), dtype=np.int64, count=len(part)).cumsum()
            last = np.minimum(np.searchsorted(reached, ends), max(len(ids) - 1, 0))
            if len(ids) and (reached[last] == ends).all():
                found = ids, np.diff(last, prepend=-1)
            else:  # some bytes have no token
                found = _flat([e.ids for e in self.left.encode_batch_fast(part, add_special_tokens=False)])
            flat.append(found[0])
            counts.append(found[1])
        return np.concatenate(flat), np.concatenate(counts)

    def words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """Of each word: whether both vocabularies spell it, its numbers of tokens, its links and its groups as text."""
        texts = words.to_pylist()
        left = self._left_ids(texts)
        # This library puts a space before each text, and gives nothing for an empty one.
        right = _flat([ids or self.space for ids in self.right.encode([t[1:] for t in texts], num_threads=1)])
        a, b = _Tokens(*left, self.left_symbols), _Tokens(*right, self.right_symbols)
        plain = words.cast(pa.binary())
        known = pc.and_(pc.equal(a.spelled(), plain), pc.equal(b.spelled(), plain)).to_numpy(zero_copy_only=False)
        if not known.all():
            a, b = (_Tokens(ids[np.repeat(known, counts)], counts * known, symbols)
                    for (ids, counts), symbols in ((left, self.left_symbols), (right, self.right_symbols)))
        links = a.ends("a").join(b.ends("b"), "end", join_type="inner", use_threads=False).sort_by("end")
        at_a, at_b = links["a"].to_numpy(), links["b"].to_numpy()
        pairs = pc.add(pc.shift_left(a.ids.take(at_a).cast(pa.int64()), pa.scalar(32, pa.int64())), b.ids.take(at_b))
        groups = pc.binary_join_element_wise(a.grouped(at_a), b.grouped(at_b), "|")
        firsts = pa.array(np.searchsorted(links["end"].to_numpy() >> 32, np.arange(len(texts) + 1)).astype(np.int32))
        return (known, np.stack([np.diff(a.offsets), np.diff(b.offsets), np.diff(firsts)]),
                pa.ListArray.from_arrays(firsts, pairs), pc.binary_join(pa.ListArray.from_arrays(firsts, groups), ";"))

    def documents(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """The columns of ``align_tokens`` for some whole texts."""
        cut = [WORDS.findall(f" {text}") if text else [] for text in texts]
        column = pa.array(chain.from_iterable(cut), pa.string()).dictionary_encode()
        known, sizes, links, groups = self.words(column.dictionary)
        codes = column.indices.to_numpy()
        counts = np.fromiter(map(len, cut), dtype=np.int64, count=len(cut))
        document = np.repeat(np.arange(len(texts)), counts)
        if not known.all():  # a document with a misspelled word has no tokens
            lost = np.zeros(len(texts), dtype=bool)
            lost[document[~known[codes]]] = True
            codes, counts = codes[~lost[document]], np.where(lost, 0, counts)
        offsets = np.concatenate([[0], counts.cumsum()])
        sums = np.concatenate([np.zeros((3, 1), np.int64), sizes[:, codes].cumsum(axis=1, dtype=np.int64)], axis=1)[:, offsets]
        held = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), groups.take(codes))
        n_a, n_b, n_groups = map(pa.array, np.diff(sums))
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                "links": pa.ListArray.from_arrays(pa.array(sums[2].astype(np.int32)), pc.list_flatten(links.take(codes))),
                "groups": pc.binary_join(held, ";")}


@lru_cache(maxsize=1)
def _aligner(byte_name: str, piece_name: str) -> Aligner:
    return Aligner(SparkFiles.get(byte_name), SparkFiles.get(piece_name))


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_a``, ``n_b``, ``n_groups``, ``links`` and ``groups``.

    Each text is encoded after a space, without special tokens. ``n_a`` and ``n_b`` count its
    tokens. ``links`` has one number per link, the first vocabulary's token in the upper 32 bits
    and the second's in the lower. ``groups`` shows the token numbers, as in ``a1,a2|b1;a3|b2,b3``.

    A NULL or empty text has no tokens, nor has one that either vocabulary spells differently,
    as with U+2581, which stands for a space in pieces. Repeated rows are aligned one by one; an
    empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    names = share_file(spark, byte_vocabulary), share_file(spark, piece_vocabulary)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*names)
        for batch in batches:
            reached = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(reached // BYTES_TOGETHER)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_pydict({key: part.column(0)} | aligner.documents(part.column(1).to_pylist()))

    rows = docs.select(F.col(key).alias(key), F.col(text).alias("text"))
    return rows.mapInArrow(align, f"`{key}` {rows.schema[0].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                  "links array<long>, groups string")


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, with some hundred thousand links at a time unless a single document has more."""
    for batch in batches:
        reached = np.cumsum(pc.list_value_length(batch.column("links")).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(reached // LINKS_TOGETHER)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            yield batch.slice(start, end - start)


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair, n, best`` for each linked pair of tokens: its links in all documents, and whether no other
    token is linked to the pair's second one more often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in _small(batches):
            found = pa.table({"pair": pc.list_flatten(batch.column(0))})
            found = found.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"])
            if total is not None:
                found = pa.concat_tables([total, found]).group_by("pair", use_threads=False).aggregate([("n", "sum")])
            total = found.rename_columns(["pair", "n"])
        if total is not None:
            yield from total.combine_chunks().to_batches()

    ship_package(aligned.sparkSession)
    counts = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return counts.join(most, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def support_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how well the corpus supports them: ``n_links``, ``n_best`` and ``count_sum``.

    ``count_sum`` adds up how often the pair of each link is linked in all documents; ``n_best``
    counts the links that are their second token's most frequent ones, ties included.

    Every executor gets the counts of all pairs. Two tokens that end together are one the end of
    the other, so there are at most as many pairs as the tokens of both vocabularies have bytes:
    some hundred thousand, however large the corpus. The aligned documents are written to the
    work folder, since they are read twice.
    """
    spark = aligned.sparkSession
    place = new_run_dir(spark, "alignment")
    aligned.write.parquet(place)
    stored = spark.read.parquet(place)
    counts = spark.sparkContext.broadcast(count_links(stored).toArrow())
    others = [field for field in stored.schema if field.name != "links"]

    def support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            lists, most = batch.column("links"), len(batch)
            rows = np.repeat(np.arange(most), pc.list_value_length(lists).to_numpy())
            found = pa.table({"row": rows, "pair": pc.list_flatten(lists)}).join(
                counts.value, "pair", join_type="inner", use_threads=False)
            sums = pa.table({"row": found["row"], "n": found["n"], "best": found["best"].cast(pa.int64())}).group_by(
                "row", use_threads=False).aggregate([("n", "sum"), ("best", "sum")])
            columns = {name: np.zeros(most, np.int64) for name in ("n_best", "count_sum")}
            columns["n_best"][sums["row"]] = sums["best_sum"]
            columns["count_sum"][sums["row"]] = sums["n_sum"]
            plain = {f.name: batch.column(f.name) for f in others}
            yield pa.RecordBatch.from_pydict(plain | {"n_links": np.bincount(rows, minlength=most)} | columns)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return stored.mapInArrow(support, f"{fields}, n_links long, n_best long, count_sum long")
