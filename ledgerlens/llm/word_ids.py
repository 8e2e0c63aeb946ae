"""Token identifiers of whole texts from a vocabulary with word ends.

Such a vocabulary drops white space and encodes each word alike wherever it stands. Texts are
therefore split in one Arrow call, their different words are cut into runs of letters or marks,
and the runs are looked up. New runs are encoded; the texts' identifiers are put together from them.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from tokenizers import Tokenizer

#: Runs that a worker keeps before it forgets those not used since as many others came: some 80 MB at most.
KEPT = 200_000
#: Longer runs are encoded each time, so that entries are small.
LONGEST_KEPT = 40
#: Runs that are encoded as one text.
_JOINED = 1_000


def _strings(column: pa.Array) -> list[str]:
    """The strings of a column without missing ones, made in one call, which takes a tenth of ``to_pylist``'s time."""
    return column.to_numpy(zero_copy_only=False).tolist()


def _lists(encoded: list[bytes]) -> pa.ListArray:
    """The numbers in each of some byte strings."""
    ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)))]) // 4
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(encoded), dtype="<u4")))


def _by_turns(chosen: np.ndarray, lists: pa.ListArray, others: pa.ListArray) -> pa.ListArray:
    """Lists from one array where ``chosen``, and from another elsewhere, each in order."""
    places = np.empty(len(chosen), dtype=np.int64)
    places[chosen], places[~chosen] = np.arange(len(lists)), len(lists) + np.arange(len(others))
    return pa.concat_arrays([lists, others]).take(pa.array(places))


def _joined(lists: pa.ListArray, codes: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """One list for each parent: the lists that its codes choose, joined. ``counts`` has each parent's codes."""
    sizes = np.diff(lists.offsets.to_numpy())[codes.to_numpy()]
    ends = np.concatenate([[0], sizes.cumsum(dtype=np.int64)])[np.concatenate([[0], counts.cumsum()])]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pc.list_flatten(lists.take(codes)))


class WordEncoder:
    """Encodes texts without adding special tokens."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        #: Texts with one of these are encoded whole: splitting cuts at the separators, the vocabulary doesn't.
        self.unsplit = "|".join([*added, r"[\x1c-\x1f]"])
        #: Tokens that end a run, by number.
        numbers = self.tokenizer.get_vocab()
        self.greatest = max(numbers.values())
        self.ends = np.zeros(self.greatest + 1, dtype=bool)
        self.ends[[number for token, number in numbers.items() if token.endswith("</w>")]] = True
        self.runs_of = self._run_pattern(vocabulary).findall
        self.young = {"\n": b""}
        self.old: dict[str, bytes] = {}

    @staticmethod
    def _run_pattern(vocabulary: str) -> re.Pattern[str]:
        """The vocabulary's own pattern for runs, with letters and numbers spelled out as far as U+00FF, or a line end."""
        with open(vocabulary, encoding="utf-8") as file:
            steps = json.load(file)["pre_tokenizer"]["pretokenizers"]
        pattern = next(step["pattern"]["Regex"] for step in steps if step["type"] == "Split")
        for kind in "LN":
            characters = "".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind)
            pattern = pattern.replace(f"\\p{{{kind}}}", characters)
        return re.compile(rf"\n|{pattern}")

    def _apart(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_runs(self, runs: list[str]) -> list[bytes]:
        """Many runs are encoded as one text, which is much faster, and told apart by the tokens that end a run."""
        texts = [" ".join(runs[i : i + _JOINED]) for i in range(0, len(runs), _JOINED)]
        data = b"".join(self._apart(texts))
        cuts = (np.flatnonzero(self.ends[np.frombuffer(data, dtype="<u4")]) + 1) * 4
        if len(cuts) != len(runs):
            return self._apart(runs)
        return list(map(data.__getitem__, map(slice, [0, *cuts[:-1]], cuts)))

    def _fetch(self, runs: list[str]) -> list[bytes]:
        """The identifiers of different runs."""
        found = list(map(self.young.get, runs))
        missing = [i for i, data in enumerate(found) if data is None]
        for i in missing:
            found[i] = self.old.get(runs[i])
        new = [i for i in missing if found[i] is None]
        for i, data in zip(new, self._encode_runs([runs[i] for i in new]), strict=True):
            found[i] = data
        self.young.update((runs[i], found[i]) for i in missing if len(runs[i]) <= LONGEST_KEPT)
        if len(self.young) > KEPT:
            self.young, self.old = {"\n": b""}, self.young
        return found

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """The identifiers of different words.

        In Latin-1, lower case keeps the normal form, so such words are cut into runs here. The
        library encodes the others.
        """
        latin = pc.invert(pc.match_substring_regex(words, "[^\\x{0}-\\x{ff}]"))
        # All words are cut in one call; a line end after each tells them apart and has no identifiers.
        runs = self.runs_of("\n".join([*_strings(words.filter(latin)), ""]).lower())
        column = pa.array(runs, pa.string()).dictionary_encode()
        found = _lists(self._fetch(_strings(column.dictionary)))
        is_end = pc.equal(column.dictionary, "\n").to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(is_end[column.indices.to_numpy()])
        return _by_turns(latin.to_numpy(zero_copy_only=False), _joined(found, column.indices, np.diff(ends, prepend=-1)),
                         _lists(self._apart(_strings(words.filter(pc.invert(latin))))))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The identifiers of each text; a missing text has none."""
        texts = pc.fill_null(texts, "")
        plain = pc.invert(pc.match_substring_regex(texts, self.unsplit))
        split = pc.utf8_split_whitespace(texts.filter(plain))
        words = pc.list_flatten(split).dictionary_encode()
        ids = _joined(self._encode_words(words.dictionary), words.indices, np.diff(split.offsets.to_numpy()))
        return _by_turns(plain.to_numpy(zero_copy_only=False), ids,
                         _lists(self._apart(_strings(texts.filter(pc.invert(plain))))))


    def encode_ended(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The identifiers of all texts in a row, each text's followed by ``end_id``, and how many each has."""
        lists = self.encode(texts)
        ids, counts = pc.list_flatten(lists).to_numpy(), np.diff(lists.offsets.to_numpy()).astype(np.int64)
        ended = np.full(len(ids) + len(counts), end_id, dtype="<u4")
        ended[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
        return ended, counts + 1


@lru_cache(maxsize=1)
def shared_encoder(name: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file that was sent to every executor.

    Spark runs a task on each core, so the library's own threads, unless asked for, would only get in each other's way.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(SparkFiles.get(name))
