"""Exact token counts at every prefix of a text, so that budgets need no second encoding."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ddlkeeper.llm.common import slices

#: Distinct words of up to LONG_WORD characters, and pairs of tokens, that a worker remembers;
#: beyond this it starts afresh.
WORDS, LONG_WORD, PAIRS = 500_000, 100, 1_000_000

MARK = "▁"  # stands for a space inside a sentencepiece vocabulary
_WORD = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")


class PrefixCounter:
    """Counts a sentencepiece BPE model's tokens at the end of every prefix.

    No piece joins text across a line feed or into the mark of a next word, so
    the count at a prefix is that of the words before it plus that of the begun
    word.  Within a word, dynamic programming over its prefixes finds each one's
    last token: the vocabulary's piece that ends there and that encoding leaves
    beside the last token of the prefix before it.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        #: Finds all pieces that end at each character of a word.
        self.pieces = ahocorasick.Automaton()
        for i in range(size):
            if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i)):
                piece = self.model.id_to_piece(i)
                self.pieces.add_word(piece, (len(piece), piece))
        self.pieces.make_automaton()
        self.beside: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def library(self, word: str) -> list[str]:
        """The library's pieces; after a line feed, which never joins, it adds no mark of its own."""
        return self.model.encode("\n" + word, out_type=str, num_threads=1)[2:]

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether encoding leaves the two pieces as they are, side by side."""
        if len(self.beside) > PAIRS:
            self.beside.clear()
        fits = self.beside[pair] = self.library("".join(pair)) == [x for x in pair if x]
        return fits

    def word(self, word: str) -> bytes:
        """By how much each character of a word changes the count, a signed byte each."""
        counts, last, beside = [0], [""], self.beside
        for at, (length, piece) in self.pieces.iter(word):
            while len(counts) <= at:  # characters outside the vocabulary: a token a byte, joining nothing
                counts.append(counts[-1] + len(word[len(counts) - 1].encode()))
                last.append("")
            if len(counts) == at + 1:
                start = at + 1 - length
                pair = (last[start], piece)
                fits = beside.get(pair)
                if fits or fits is None and self._fits(pair):
                    counts.append(counts[start] + 1)
                    last.append(piece)
        while len(counts) <= len(word):
            counts.append(counts[-1] + len(word[len(counts) - 1].encode()))
        steps = bytes([(b - a) & 255 for a, b in pairwise(counts)])
        if len(self.words) > WORDS:
            self.words.clear()
        if len(word) <= LONG_WORD:
            self.words[word] = steps
        return steps

    def text(self, text: str | None) -> bytes:
        """The same for a whole text; the mark put before it counts with its first character."""
        if not text:
            return b""
        found = _WORD.findall(MARK + text.replace(" ", MARK))
        known = self.words
        joined = b"".join([known.get(w) or self.word(w) for w in found])
        first = np.frombuffer(joined[:2], np.int8).sum(dtype=np.int8)
        return first.tobytes() + joined[2:]


@lru_cache(2)
def counter(path: str) -> PrefixCounter:
    """One counter for each worker process, which later tasks use again."""
    return PrefixCounter(path)


def tokens_at(steps: bytes, characters: int | None = None) -> int:
    """Tokens of a text's first ``characters`` characters (of all without it), from its stored steps."""
    return int(np.frombuffer(steps, np.int8)[:characters].sum(dtype=np.int64))


def characters_within(steps: bytes, budget: int) -> int:
    """The most leading characters of a text that take at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def prefix_counts(docs: DataFrame, tokenizer: str, budget: int, key: str = "doc_id") -> DataFrame:
    """One row per document: ``n_bytes``, ``n_tokens``, ``within_budget`` and ``steps``.

    ``steps`` stores the exact count at every prefix, as :func:`tokens_at` reads
    it; ``within_budget`` is how many leading characters take at most ``budget``
    tokens.  Null and empty texts have no tokens.  Repeated rows stay.
    """
    schema = pa.schema([(key, docs.schema[key].dataType.typeName() == "string" and pa.string()
                         or pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()),
                        ("within_budget", pa.int64()), ("steps", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_text = counter(tokenizer).text
        for batch in slices(batches):
            steps = [count_text(t) for t in batch.column("text").to_pylist()]
            totals = [tokens_at(s) for s in steps]
            yield pa.RecordBatch.from_arrays([
                batch.column(key).cast(schema[0].type),
                pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(
                    pa.int64()),
                pa.array(totals, pa.int64()),
                pa.array([len(s) if n <= budget else characters_within(s, budget)
                          for s, n in zip(steps, totals, strict=True)], pa.int64()),
                pa.array(steps, pa.binary())], schema=schema)

    kind = "string" if schema[0].type == pa.string() else "long"
    return docs.select(key, F.col("text").alias("text")).mapInArrow(
        count, f"{key} {kind}, n_bytes long, n_tokens long, within_budget long, steps binary")
