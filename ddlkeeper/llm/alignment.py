"""Aligns two tokenizers' tokens over the same bytes and counts which ids overlap how often."""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from ddlkeeper.llm.common import slices
from ddlkeeper.llm.tokens import ByteLevelEncoder
from ddlkeeper.session import materialize

#: Distinct words whose alignment a worker remembers; beyond this it forgets the half used least.
WORDS = 500_000
#: Counted pairs of ids that are sent to the workers at once, 13 bytes each.
PAIRS_AT_ONCE = 4_000_000

MARK = "▁"  # stands for a space inside a sentencepiece vocabulary
#: Neither tokenizer joins text across the space before a word, but for texts with such spaces.
_MIXED_SPACE = re.compile(r"\s \s?| \s| \Z")
#: A word of Latin letters, marks after it and a next line's word, which A always cuts apart.
_LATIN = "[A-Za-zÀ-ÖØ-öø-ɏ]"
_PARTS = re.compile(rf"( ?{_LATIN}+)([.,;:!?]*)(\n?)((?:(?<=\n){_LATIN}+)?)")
_MARKED_WORD = re.compile(f"{_LATIN}[.,;:!?]")
#: The alignment of what a tokenizer does not give back byte for byte.
NOTHING = (None, (0, 0, 0, 0), b"")
_BYTE = re.compile("<0x([0-9A-F]{2})>")


def groups(a_ends: list[int], b_ends: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Where tokens of both lists end at the same byte: each group's bounds in A and in B."""
    a_index, b_index = dict(zip(a_ends, count(1))), dict(zip(b_ends, count(1)))
    ends = sorted(a_index.keys() & b_index.keys())
    a_cuts, b_cuts = [a_index[end] for end in ends], [b_index[end] for end in ends]
    return zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts)


def links(i: int, j: int, a_ends: list[int], b_ends: list[int]) -> Iterator[tuple[int, int]]:
    """All pairs of tokens whose bytes overlap, in the group that begins with tokens i and j."""
    while True:
        yield i, j
        left, right = a_ends[i], b_ends[j]
        if left == right:  # only at the group's end
            return
        i, j = i + (left < right), j + (right < left)


class _Codes(dict):
    """Numbers words as they come; ``fresh`` holds those not yet aligned."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        self.fresh.append(word)
        return code


class Aligner:
    """A byte-level BPE tokenizer (A) beside a sentencepiece BPE model (B), special tokens as plain text.

    Both read a text with a space before it.  Each distinct word is aligned
    once and looked up after.
    """

    def __init__(self, a_path: str, b_path: str):
        self.a = ByteLevelEncoder(a_path)
        self.a.library.encode_special_tokens = True
        self.a.special = []
        self.b = SentencePieceProcessor(model_file=b_path)
        names = list(map(self.a.library.id_to_token, range(self.a.library.get_vocab_size())))
        # The byte behind each character of A's vocabulary, learnt from texts that hold every byte of UTF-8.
        level, byte = ByteLevel(add_prefix_space=False, use_regex=False), {}
        for text in map(chr, (*range(0x800), *range(0x1000, sys.maxunicode, 0x1000))):
            byte.update(zip(level.pre_tokenize_str(text)[0][0], text.encode(), strict=True))
        self.a_bytes = [bytes(map(byte.get, x)) if byte.keys() >= set(x) else x.encode() for x in names]
        self.b_bytes = [self._piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = list(map(len, self.a_bytes)), list(map(len, self.b_bytes))
        # B cuts there too, unless its vocabulary joins letters with marks; then words stay whole.
        joins = any(_MARKED_WORD.search(self.b.id_to_piece(i)) for i in range(len(self.b_bytes)))
        self.parts = re.compile("(.*)", re.DOTALL) if joins else _PARTS
        #: Pairs of ids are stored as one number, a * base + b.
        self.base = len(self.b_bytes)
        self.pair = np.min_scalar_type(len(names) * self.base)
        self.codes = _Codes()
        #: The alignment of each part of a word.
        self.known: dict[str, tuple] = {}
        self.shown: list[str | None] = []
        self.sizes = np.zeros((0, 4), np.int64)
        self.flat, self.ends = np.zeros(0, self.pair), np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE.fullmatch(piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace(MARK, " ").encode()

    def forget_rare(self) -> None:
        keep = np.sort(np.argsort(-self.uses, kind="stable")[:WORDS // 2])
        words, self.codes, self.known = list(self.codes), _Codes(), {}
        for i in keep.tolist():
            self.codes[words[i]] = len(self.codes)
        self.shown = [self.shown[i] for i in keep.tolist()]
        self.flat, steps = self._links_of(keep)
        self.sizes, self.ends, self.uses = self.sizes[keep], steps, self.uses[keep] // 2

    def _links_of(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of these words one after another, and where each word's begin."""
        sizes = self.sizes[code, 3]
        steps = np.concatenate([[0], np.cumsum(sizes)])
        return self.flat[np.arange(steps[-1]) + np.repeat(self.ends[code] - steps[:-1], sizes)], steps

    def align(self, data: bytes, a: list[int], b: list[int]) -> tuple[str | None, tuple, bytes]:
        """The groups as text, the numbers of tokens, groups and links, and the links; none if bytes differ."""
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(
                map(self.b_bytes.__getitem__, b)) != data:
            return NOTHING
        a_ends = list(accumulate([self.a_sizes[x] for x in a]))
        b_ends = list(accumulate([self.b_sizes[x] for x in b]))
        shown, found, base = [], [], self.base
        for i, k, j, m in groups(a_ends, b_ends):
            if k - i == m - j == 1:
                shown.append(f"{a[i]}|{b[j]}")
                found.append(a[i] * base + b[j])
            else:
                shown.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
                found += [a[x] * base + b[y] for x, y in links(i, j, a_ends, b_ends)]
        return (";".join(shown), (len(a), len(b), len(shown), len(found)),
                array(self.pair.char, found).tobytes())

    def _learn(self) -> None:
        words, self.codes.fresh = self.codes.fresh, []
        parts = [[x for x in m.groups() if x] if (m := self.parts.fullmatch(w)) else [w] for w in words]
        fresh = list(dict.fromkeys(x for own in parts for x in own if x not in self.known))
        ids, bounds = self.a.encode(fresh)
        ids, bounds = ids.tolist(), bounds.tolist()
        self.a.forget()  # what it remembers is in the alignments
        # After a line feed, which never joins, the model adds no mark of its own.
        b = self.b.encode(["\n" + x for x in fresh], num_threads=1)
        for i, x in enumerate(fresh):
            self.known[x] = self.align(x.encode(), ids[bounds[i]:bounds[i + 1]], b[i][2:])
        found = [self._joined([self.known[x] for x in own]) for own in parts]
        self.shown += [x[0] for x in found]
        sizes = np.array([x[1] for x in found], np.int64).reshape(-1, 4)
        self.sizes = np.concatenate([self.sizes, sizes])
        self.uses = np.concatenate([self.uses, np.zeros(len(sizes), np.int64)])
        self.flat = np.concatenate([self.flat, np.frombuffer(b"".join([x[2] for x in found]), self.pair)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes[:, 3])])

    @staticmethod
    def _joined(parts: list[tuple]) -> tuple:
        if len(parts) == 1:
            return parts[0]
        shown, sizes, found = zip(*parts, strict=True)
        if None in shown:
            return NOTHING
        return ";".join(shown), tuple(map(sum, zip(*sizes, strict=True))), b"".join(found)

    def texts(self, texts: list[str | None]) -> list[tuple]:
        """Per text: its groups as text, four numbers as in :meth:`align`, and its links as bytes."""
        if len(self.codes) > WORDS:
            self.forget_rare()
        codes = []
        for text in texts:
            if not text or _MIXED_SPACE.search(" " + text):
                codes.append(None)
            else:
                codes.append(list(map(self.codes.__getitem__, [" " + w for w in text.split(" ")])))
        self._learn()
        used = np.fromiter(chain.from_iterable(filter(None, codes)), np.int64)
        self.uses += np.bincount(used, minlength=len(self.uses))
        out = []
        for text, found in zip(texts, codes, strict=True):
            if not text:
                out.append(("", 0, 0, 0, 0, b""))
            elif found is None:
                shown, sizes, pairs = self.align(
                    b" " + text.encode(), self.a.encode([" " + text])[0].tolist(),
                    self.b.encode(text))
                out.append((shown or "", *sizes, pairs))
            else:
                shown = list(map(self.shown.__getitem__, found))
                if None in shown:
                    out.append(("", 0, 0, 0, 0, b""))
                    continue
                code = np.array(found)
                pairs, _ = self._links_of(code)
                out.append((";".join(shown), *self.sizes[code].sum(0).tolist(), pairs.tobytes()))
        return out


@lru_cache(2)
def aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner for each worker process, which later tasks use again."""
    return Aligner(a_path, b_path)


def align_tokens(docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: ``groups``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``links``.

    ``groups`` names the ids between bytes where tokens of both end, as in
    ``5,6|9;7|3,4``.  ``links`` holds a number for each pair of tokens that
    overlap, as :func:`pair_counts` reads it.  Null and empty texts have no
    tokens, nor have texts that either tokenizer does not give back byte for
    byte.  Repeated rows stay, and other columns do not matter.
    """
    named = docs.select(key, F.col("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_path, b_path).texts
        for batch in slices(batches, chars=1_000_000):
            shown, *sizes, pairs = zip(*align(batch.column("text").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(shown, pa.string()), *(pa.array(x, pa.int64()) for x in sizes),
                 pa.array(pairs, pa.binary())],
                names=[key, "groups", "n_a", "n_b", "n_groups", "n_links", "links"])

    return named.mapInArrow(run, f"{key} {named.schema[key].dataType.simpleString()}, groups string, "
                            "n_a long, n_b long, n_groups long, n_links long, links binary")


def pair_counts(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How many links hold each pair of ids: ``pair``, ``a``, ``b``, ``n``; ``best`` marks B's most frequent ones.

    There are at most as many rows as the vocabularies allow, however large the corpus.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = aligner(a_path, b_path).pair
        pairs, n, held, size = np.zeros(0, kind), np.zeros(0, np.int64), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            found, times = np.unique(np.frombuffer(b"".join(held), kind), return_counts=True)
            every, place = np.unique(np.concatenate([pairs, found]), return_inverse=True)
            total = np.zeros(len(every), np.int64)
            np.add.at(total, place, np.concatenate([n, times]))
            return every, total

        for batch in batches:
            for data in batch.column(0).to_pylist():
                held.append(data)
                size += len(data)
                if size > 40_000_000:
                    pairs, n = merged()
                    held, size = [], 0
        pairs, n = merged()
        for i in range(0, len(pairs), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(x[i:i + (1 << 16)].astype(np.int64))
                                              for x in (pairs, n)], names=["pair", "n"])

    base = aligner(a_path, b_path).base
    counted = aligned.select("links").mapInArrow(tally, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n"))
    a, b = F.expr(f"pair div {base}").cast("int"), (F.col("pair") % base).cast("int")
    return counted.select("pair", a.alias("a"), b.alias("b"), "n").withColumn(
        "best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def link_frequencies(docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id") -> DataFrame:
    """:func:`align_tokens` without its links, but with what the whole corpus says about them.

    ``count_sum`` adds up how often each link's pair of ids is linked;
    ``n_best`` counts the links whose pair is the most frequent of its B id.
    ``groups`` is given as its SHA-256 in ``groups_sha256``, empty without tokens.
    """
    shown = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = materialize(align_tokens(docs, a_path, b_path, key).withColumn(
        "groups_sha256", shown).drop("groups").withColumns(
        {"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}), "aligned")
    counted = materialize(pair_counts(aligned, a_path, b_path), "pair_counts")
    rounds = -(-counted.count() // PAIRS_AT_ONCE)
    for i in range(rounds):
        if i:
            aligned = materialize(aligned, "aligned")
        part = counted.filter(F.col("pair") % rounds == i).select("pair", "n", "best").toArrow()
        aligned = _add_counts(aligned, part, aligner(a_path, b_path).pair)
    return aligned.drop("links")


def _add_counts(aligned: DataFrame, part: pa.Table, kind: np.dtype) -> DataFrame:
    """Adds what ``part`` of the counted pairs says about each row's links."""
    pairs, n, best = (part.column(c).to_numpy() for c in ("pair", "n", "best"))
    order = np.argsort(pairs)
    known = aligned.sparkSession.sparkContext.broadcast(
        (pairs[order].astype(kind), n[order], best[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in slices(batches, "links", 8_000_000):
            held = batch.column("links").to_pylist()
            wanted, place = np.unique(np.frombuffer(b"".join(held), kind), return_inverse=True)
            at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            has = pairs[at] == wanted
            ends = np.cumsum([0, *(len(x) // kind.itemsize for x in held)])
            for name, values in (("n_best", best), ("count_sum", n)):
                steps = np.concatenate([[0], np.cumsum(np.where(has, values[at], 0)[place])])
                column = batch.schema.get_field_index(name)
                total = batch.column(name).to_numpy() + np.diff(steps[ends])
                batch = batch.set_column(column, name, pa.array(total, pa.int64()))
            yield batch

    return aligned.mapInArrow(run, aligned.schema)
