"""Fast exact tokenization inside tasks: every distinct piece of text is encoded once and looked up after."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Distinct pieces that a worker remembers; beyond this it starts afresh.
PIECES = 500_000

#: Runs of words and white space between which a byte-level pre-tokenizer always cuts.
_PIECE = re.compile(r" ?\S+|\s+(?!\S)|\s")
#: Where cutting before each space alone would differ from that.
_MIXED_SPACE = re.compile(r" \s| \Z")
#: White space to Python's patterns, but not to the tokenizer's.
_SEPARATORS = re.compile("[\x1c-\x1f]")


#: Below this character all versions of Unicode agree on what is a letter; so there, the
#: pre-tokenizer's pattern can be written with Python's classes and the numbers they call letters.
_SETTLED = "\u0530"
_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_²³¹¼½¾]+| ?[\d²³¹¼½¾]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")

#: Marks that the pattern cuts off a word before them.
_MARKS = frozenset(",.;:!?")


class _Parts(dict):
    """The ids of single pre-tokens, by the library's BPE model."""

    def __init__(self, library: Tokenizer):
        super().__init__()
        self.model = library.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        # The printable character that stands for each byte, learnt from the two bytes of a letter.
        self.shown = {}
        for code in range(0x800):
            data = chr(code).encode()
            self.shown.update(zip(data, level.pre_tokenize_str(chr(code))[0][0], strict=True))
        self.space = self.shown[ord(" ")]

    def __missing__(self, part: str) -> list[int]:
        if part.isascii() and part.isprintable():  # only the space is shown as another character
            shown = part.replace(" ", self.space)
        else:
            shown = part.encode().decode("latin-1").translate(self.shown)
        ids = [t.id for t in self.model.tokenize(shown)]
        if len(self) < PIECES:
            self[part] = ids
        return ids


class _Codes(dict):
    """Numbers pieces as they come; ``fresh`` holds those not yet encoded."""

    def __init__(self, encoder: ByteLevelEncoder, lead: str):
        super().__init__()
        self.encoder, self.lead = encoder, lead

    def __missing__(self, piece: str) -> int:
        code = self[piece] = self.encoder.number(self.lead + piece)
        return code


class ByteLevelEncoder:
    """A byte-level BPE tokenizer (one that cuts by GPT-2's pattern) for many texts.

    The pattern never joins text across the start of a `` word``, so a text's
    ids are those of its pieces one after another.  Texts with an added token's
    string go to the library whole.  Empty and null texts have no ids.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.parts = _Parts(self.library)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.parts.clear()
        self.after_space, self.whole = _Codes(self, " "), _Codes(self, "")
        self.fresh: list[str] = []
        self.known = 0
        self.flat, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def number(self, piece: str) -> int:
        self.fresh.append(piece)
        return self.known + len(self.fresh) - 1

    def _learn(self) -> None:
        if self.fresh:
            ids = list(map(self._piece_ids, self.fresh))
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
            self.flat = np.concatenate([self.flat, flat])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.known += len(self.fresh)
            self.fresh = []

    def _piece_ids(self, piece: str) -> list[int]:
        word = piece[1:] if piece[:1] == " " else piece
        settled = piece.isascii() or max(piece) < _SETTLED
        if settled and word.isalpha():
            return self.parts[piece]
        if settled and word[-1:] in _MARKS and word[:-1].isalpha():
            return self.parts[piece[:-1]] + self.parts[piece[-1]]
        if settled and not _SEPARATORS.search(piece):
            parts = _PATTERN.findall(piece)
            if len(parts) == 1:
                return self.parts[piece]
            if not any(s in piece for s in self.special):
                return list(chain.from_iterable(map(self.parts.__getitem__, parts)))
        return self.library.encode(piece, add_special_tokens=False).ids

    def _codes(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pieces one after another, and where each text's begin.

        Most texts are cut at their spaces, where each distinct word of them all
        is looked up once.
        """
        plain, odd = [], {}
        for i, text in enumerate(texts):
            if not text:
                odd[i] = []
            elif any(s in text for s in self.special):
                odd[i] = [self.whole[text]]
            elif _MIXED_SPACE.search(text):
                pieces = [text] if _SEPARATORS.search(text) else _PIECE.findall(text)
                odd[i] = list(map(self.whole.__getitem__, pieces))
            else:
                plain.append(text)
        cut = pc.split_pattern(pa.array(plain, pa.large_string()), " ")
        first = cut.offsets.to_numpy()
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        known = np.fromiter(map(self.after_space.__getitem__, distinct), np.int64, len(distinct))
        codes = known[words.indices.to_numpy()]
        codes[first[:-1]] = [self.whole[text.partition(" ")[0]] for text in plain]
        sizes = np.zeros(len(texts), np.int64)
        sizes[[i for i in range(len(texts)) if i not in odd]] = np.diff(first)
        if odd:
            sizes[list(odd)] = list(map(len, odd.values()))
            places = np.repeat(np.isin(np.arange(len(texts)), list(odd)), sizes)
            every = np.empty(len(places), np.int64)
            every[places] = list(chain.from_iterable(odd.values()))
            every[~places] = codes
            codes = every
        return codes, np.concatenate([[0], np.cumsum(sizes)])

    def encode(self, texts: list[str | None], end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's begin (with the total at the end).

        ``end`` is an id put after each text.
        """
        if self.known > PIECES:
            self.forget()
        code, counts = self._codes(texts)
        self._learn()
        sizes = self.ends[code + 1] - self.ends[code]
        done = np.concatenate([[0], np.cumsum(sizes)])
        source = np.arange(done[-1]) + np.repeat(self.ends[code] - done[:-1], sizes)
        ids = self.flat[source]
        bounds = done[counts]
        if end is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))


@lru_cache(2)
def encoder(path: str) -> ByteLevelEncoder:
    """One encoder for each worker process, which later tasks use again."""
    return ByteLevelEncoder(path)
