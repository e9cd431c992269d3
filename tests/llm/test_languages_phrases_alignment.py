"""Language guesses by held-out accuracy; phrases and token alignment against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ddlkeeper.llm import alignment, languages, phrases
from ddlkeeper.llm.common import tokenizer_file

SYLLABLES = {"aa": ["ka", "ro", "mi", "tu", "é"], "bb": ["sch", "ung", "ein", "ö", "der"],
             "cc": ["日", "本", "語", "の", "に"]}


def _prose(rng: random.Random, lang: str, n: int) -> str:
    word = lambda: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))
    return " ".join(word() + rng.choice(["", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def prose(spark):
    rng = random.Random(3)
    rows = [(i, _prose(rng, lang, rng.randint(3, 80)), lang, "x") for i, lang in enumerate(
        rng.choice(list(SYLLABLES)) for _ in range(300))]
    rows += [(1000, None, "aa", "x"), (1001, "", "aa", "x"), (1002, "12 ?!", "bb", "x"),
             (1003, rows[0][1], None, "x"), (1004, rows[0][1], rows[0][2], "x"),
             (1005, _prose(rng, "bb", 40_000), None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)


def test_held_out_texts_get_their_language(prose):
    model = languages.fit(prose.filter("doc_id % 3 <> 1"), learned=60, landmarks=12)
    assert model.languages == sorted(SYLLABLES)
    got = {r.doc_id: r for r in languages.predict(prose, model).collect()}
    assert all(0 <= r.score <= 1 for r in got.values())
    truth = {r.doc_id: r.lang for r in prose.collect()}
    held_out = [i for i in truth if i < 300 and i % 3 == 1]
    assert sum(got[i].lang_pred == truth[i] for i in held_out) >= 0.97 * len(held_out)
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1005)] == ["und", "und", "und", "bb"]
    assert got[1003].lang_pred == got[1004].lang_pred == truth[0]


def test_kernels_count_the_sequences_that_two_texts_share():
    texts = ["Kato, mika", "ka-TO mi", "über", "x"]
    sequences = []
    for text in texts:
        plain = re.sub(r"[^\w]+", " ", f" {text.lower()} ")
        sequences.append({plain[i:i + n] for n in languages.SPECTRUM for i in range(len(plain) - n + 1)})
    found, lettered = languages.presence(texts)
    assert lettered.all()
    assert (found.astype(int) @ found.T.astype(int)).tolist() == [
        [len(a & b) for b in sequences] for a in sequences]


def test_nothing_learnt_and_empty_tables(prose):
    model = languages.fit(prose.limit(0))
    assert {r.lang_pred for r in languages.predict(prose, model).collect()} == {"und"}
    assert languages.predict(prose.limit(0), model).count() == 0
    assert phrases.collocations(prose.limit(0)).count() == 0
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    assert alignment.link_frequencies(prose.limit(0), *paths).count() == 0


def _phrase_rows(rows, least, top, share):
    lower = {i: i + 32 for i in range(65, 91)}
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                count[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in known.items() if len(p) == 3 for q in (p[:2], p[1:])
                  if 100 * a >= share * known[q]}
        best = []
        for p, a in known.items():
            if p not in inside:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [1 << 27, 1 << 9])
def test_phrases_equal_brute_force(spark, cells):  # of few cells, phrases share theirs with others
    rng = random.Random(7)
    words = [f"w{i}" for i in range(12)] + ["New", "york", "CITY", "é", "\x00", "\x1c", "ÿ", "日本"]
    make = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"])
                             for _ in range(n))
    shared = make(200)
    rows = [("en", None), ("en", ""), ("en", " .\n, "), (None, "New York City " * 30), ("xx", "a a a a " * 40),
            ("xx", "a"), ("en", make(5000)), *[("en", shared)] * 12, *[("und", make(9) + shared)] * 5,
            *((rng.choice(["en", "xx"]), make(rng.randint(1, 90))) for _ in range(80))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, n string")
    got = phrases.collocations(docs.repartition(3), least=5, top=100, cells=cells)
    want = _phrase_rows(rows, 5, 100, 50)
    assert len(want) > 150
    assert sorted(map(tuple, got.collect())) == want


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    a, left, right = 3_000_000_007, 3_000_000_011, 3_000_000_019
    counted = spark.createDataFrame([("en", 0, "", 2**40), ("en", 1, "x", left), ("en", 1, "y", right),
                                     ("en", 2, "x y", a)], "lang string, size int, phrase string, f long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: counted)
    docs = spark.createDataFrame([("en", "x y")], "lang string, text string")
    assert phrases.collocations(docs).first().score == 10**6 * a * a // (left * right)


def _aligned_by_bytes(a, b, a_bytes, b_bytes):
    """Groups and links from each token's byte range."""
    def ranges(ids, data):
        end = 0
        for i in ids:
            start, end = end, end + len(data(i))
            yield i, start, end
    a, b = list(ranges(a, a_bytes)), list(ranges(b, b_bytes))
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    cut, shown = 0, []
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        shown.append("|".join(",".join(str(i) for i, s, e in x if s >= cut and e <= end) for x in (a, b)))
        cut = end
    return ";".join(shown), links


@pytest.mark.parametrize("at_once", [100, 4_000_000])
def test_alignment_equals_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
    rng = random.Random(9)
    texts = [None, "", " ", "\n", " a", "a  b", "a \n b ", "x▁y", "<s> <|endoftext|> z", "naïve 漢字 🙂!", "\x00\x1c .",
             "it's 12345 don't", "internationalization " * 50, "w" * 3000, "same text", "same text",
             *("".join(rng.choice(["Token", "izer", "s", " ", " ", ".", "\n", "é", "語", "'s"])
                       for _ in range(rng.randint(1, 60))) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a string").repartition(3)
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    level = ByteLevel(add_prefix_space=False, use_regex=False)
    shown = {}
    for c in (*range(0x800), *range(0x1000, 0x110000, 0x1000)):
        shown.update(zip(level.pre_tokenize_str(chr(c))[0][0], chr(c).encode(), strict=True))
    a_bytes = lambda i: bytes(shown[c] for c in a.id_to_token(i))
    b_bytes = lambda i: (bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                         else b.id_to_piece(i).replace("▁", " ").encode())
    want, counts = {}, Counter()
    for i, text in enumerate(texts):
        left, right = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if not text or b"".join(map(b_bytes, right)) != (" " + text).encode():
            left = right = []
        groups, links = _aligned_by_bytes(left, right, a_bytes, b_bytes)
        counts.update(links)
        want[i] = (len(left), len(right), groups, links)
    assert want[7][0] == 0 and want[8][0] > 0
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    got = {r.doc_id: r for r in alignment.link_frequencies(docs, *paths).collect()}
    for i, (n_a, n_b, groups, links) in want.items():
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (
            n_a, n_b, groups.count("|"), len(links), groups and sha256(groups.encode()).hexdigest()), texts[i]
        assert (r.count_sum, r.n_best) == (sum(counts[x] for x in links),
                                           sum(counts[x] == best[x[1]] for x in links))


def test_forgotten_words_are_aligned_again(monkeypatch):
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    rng = random.Random(2)
    texts = [_prose(rng, "bb", 30) for _ in range(40)]
    want = alignment.Aligner(*paths).texts(texts)
    monkeypatch.setattr(alignment, "WORDS", 50)
    aligner = alignment.Aligner(*paths)
    assert [x for text in texts for x in aligner.texts([text])] == want
    assert len(aligner.codes) < 150
