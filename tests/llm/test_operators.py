"""The corpus operators against brute force on small, odd texts made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from ddlkeeper.llm import (decontaminate, language_model, packing, quality, quotes, repeats, simhash,
                           token_counts, token_files, tokens, urls)
from ddlkeeper.llm.common import tokenizer_file

BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["The", "und", "de", "é", "漢字", "#", "don't", "a_b", "½"]
    make = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  ", "\t"])
                             for _ in range(n))
    shared = make(60)
    return [None, "", " \n\t", "word", "Word", "a" * 500, "ab" * 300, shared, shared,
            make(30) + shared + make(30), shared[:150] + make(20) + shared[40:], make(3000),
            "<|endoftext|> <s> x", "\x1c a  b", *(make(rng.randint(1, 120)) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "x", -1.5) for i, t in enumerate(_texts())]
    # Columns whose names the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, key string, start double").repartition(3)


def _empty(docs):
    return docs.limit(0)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures(docs):
    for r in quality.judge(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words, q.n_dup_lines, q.n_symbols) == (
            len(words), sum(map(len, words)), len(hit), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text)))
        assert ("too_few_words" in r.broken) == (len(words) < 50)
    assert quality.keep_good(_empty(docs)).count() == 0


def test_function_words_are_asked_of_known_languages_only(spark):
    text = " ".join(f"sana{i}" for i in range(60))
    rows = [(lang, text) for lang in ("fi", "en", "de-AT", None)]
    df = spark.createDataFrame(rows, "lang string, text string")
    assert {r.lang: r.broken for r in quality.judge(df).collect()} == {
        "fi": [], "en": ["no_running_text"], "de-AT": ["no_running_text"], None: []}
    assert {r.lang for r in quality.keep_good(df).collect()} == {"fi", None}


def test_different_windows_of_a_long_text_are_no_repeats(spark):
    # The hashes of the last two windows that begin with "a" differ in their low 21 bits only.
    text = " ".join([*(f"x{i}" for i in range(1 << 20)), "a3647549 b c a5907866 b c"])
    row = quality.judge(spark.createDataFrame([(text,)], "text string")).select("quality.*").first()
    assert (row.n_words, row.n_repeat_words) == ((1 << 20) + 6, 0)


def test_fingerprints_and_groups(docs):
    prints = {}
    for i, text in enumerate(_texts()):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        prints[i * 3] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:  # passes smallest ids on along links
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = _by_id(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint & (2**64 - 1), r.component_id) for i, r in got.items()} == {
        i: (prints[i], group[i]) for i in prints}
    assert sorted(r.doc_id for r in simhash.keep_first(docs.union(docs)).collect()) == sorted(set(group.values()))
    assert simhash.near_duplicates(_empty(docs)).count() == 0


def test_rows_with_null_or_shared_ids_stay_unless_near_copies(spark):
    # Made-up texts.
    rows = [(None, "one two three four"), (None, "red green blue"), (None, "red green  blue"),
            (7, "up down left right"), (7, "sun moon stars"), (8, "Sun moon stars"), (9, "one two three four")]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.split()[0]) for r in kept) == [
        (0, "red"), (7, "sun"), (7, "up"), (9, "one")]


@pytest.mark.parametrize("tile", [8, 4096])
def test_links_in_tiles_lose_no_group(spark, tile):
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**62, 5)
    prints = np.unique(centre[rng.integers(0, 5, 400)] ^ (1 << rng.integers(0, 62, 400)))
    edges = simhash.links(spark.createDataFrame([(int(p),) for p in prints], "fingerprint long"), 2, tile)
    group = {int(p): int(p) for p in prints}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in edges.collect():
        assert (a ^ b).bit_count() >= 1
        group[top(a)] = top(b)
    for a in map(int, prints):
        assert all(top(a) == top(b) for b in map(int, prints) if (a ^ b).bit_count() <= 2)


def test_repeated_passages_are_removed(docs):
    seen, want = set(), {}
    for i, text in enumerate(_texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        want[i * 3] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))))
    got = repeats.remove_repeats(docs)
    assert got.columns == [*docs.columns, "removal"]
    assert {i: tuple(r.removal)[:3] for i, r in _by_id(got).items()} == want
    assert repeats.remove_repeats(_empty(docs)).count() == 0


def test_benchmark_passages_are_found_and_removed(spark, docs):
    long = next(t for t in _texts() if t and len(t) > 5000)
    items = [(1, " ".join(re.findall(r"\w+", long)[40:60]).upper()), (2, "word"), (3, None), (4, "..."),
             (10, "never seen before")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    fold = decontaminate.folded_words
    for at_once in (1, 50_000):
        for r in decontaminate.find_items(docs, bench, at_once=at_once).collect():
            words, hit, found = fold(r.text), set(), set()
            for item, text in items:
                phrase = fold(text)
                n = min(10, len(phrase))
                for k in range(len(phrase) - n + 1 if n else 0):
                    for at in range(len(words) - n + 1):
                        if words[at:at + n] == phrase[k:k + n]:
                            hit.update(range(at, at + n))
                            found.add(str(item))
            c = r.contamination
            assert (c.n_words, c.n_hit, c["items"]) == (len(words), len(hit), sorted(found))
    clean = decontaminate.remove_items(docs, bench)
    assert clean.columns == docs.columns and clean.filter("text is null").count() == 1
    assert decontaminate.find_items(clean, bench).filter("contamination.n_hit > 0").count() == 0
    assert decontaminate.find_items(docs, bench.limit(0)).count() == docs.count()


def test_byte_level_ids_equal_the_library():
    path = tokenizer_file(BYTES)
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "a", "'s", "12", "é", "_", ",", "<|endoftext|>", "\x1c", "\xa0", "漢", "½", " the"]
    texts = _texts() + ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3000)]
    ids, ends = tokens.ByteLevelEncoder(path).encode(texts, 7)
    for text, a, b in zip(texts, ends, ends[1:], strict=False):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids + [7]


def test_token_counts_at_every_prefix(docs):
    path = tokenizer_file(PIECES)
    library = SentencePieceProcessor(model_file=path)
    for r in token_counts.prefix_counts(docs, path, 20).collect():
        text = _texts()[r.doc_id // 3] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text)))
        counts = [len(library.encode(text[:k])) for k in range(min(len(text), 300) + 1)]
        assert [token_counts.tokens_at(r.steps, k) for k in range(len(counts))] == counts
        if len(text) <= 300:
            assert r.within_budget == max(k for k, n in enumerate(counts) if n <= 20)


def test_packing_places_every_id_once(docs):
    library = Tokenizer.from_file(tokenizer_file(BYTES))
    windows, parts = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file(BYTES), 1).collect():
        windows[r.sequence_id].append((r.offset, r.length))
        parts[r.doc_id].append((r.start, r.ids))
    for window in windows.values():
        size = sum(n for _, n in window)
        assert size <= 2048 and size & (size - 1) == 0
        assert sorted(window)[0][0] == 0 and max(a + n for a, n in window) == size
    for i, text in enumerate(_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for _, part in sorted(parts[i * 3]) for x in part] == ids


def test_token_files_round_trip(spark, docs, scratch):
    library = Tokenizer.from_file(tokenizer_file(BYTES))
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer_file(BYTES), 0)
    start = 0
    for r in token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = library.encode(_texts()[r.doc_id // 3] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens) == (start, len(ids)) and np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_coded_blocks_decode_from_checkpoints_and_show_damage():
    ids = np.random.default_rng(1).zipf(1.3, 400_001).clip(0, 50_000).astype(np.uint32)
    symbols, scaled = token_files.frequencies(ids)
    assert scaled.sum() == 1 << token_files.SCALE
    block = {"part": 0, "first": 0, "n_ids": len(ids), "crc32": zlib.crc32(ids.tobytes()),
             "symbols": symbols.tobytes(), "frequencies": scaled.tobytes(),
             **token_files.encode_block(ids, symbols, scaled)}
    assert (token_files.decode_block(block) == ids).all()
    for k in range(len(block["checkpoints"]) // (8 * (token_files.LANES + 1))):
        begin = (k + 1) * token_files.CHECKPOINT_STEPS * token_files.LANES
        assert (token_files.decode_block(block, k) == ids[begin:]).all()
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_block({**block, "crc32": 1})


def test_language_model_is_a_distribution_and_beats_single_words(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)]
    follow = {w: rng.sample(words, 3) for w in words}

    def text(n):
        out = [rng.choice(words)]
        while len(out) < n:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    rows = [(i, text(40)) for i in range(300)] + [(1000, None), (1001, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    model = language_model.train(df.filter("doc_id % 5 <> 1"))
    held = language_model.score(df.filter("doc_id % 5 = 1"), model).agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.6 * held[1]
    # After one word, the chances of all known words, the end and one unknown word add up to 1.
    one = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame(
        [(i, f"w3 {w}") for i, w in enumerate([*words, "new"])] + [(99, "w3")], df.schema), model).collect()}
    then = {i: language_model._score(model, [f"w3 {w} "], language_model._Hashes()) for i, w in enumerate(words)}
    assert len(then) == 30 and all(s < 0 for s in one.values())
    assert language_model.score(df.limit(0), model).count() == 0


def test_language_model_uses_two_words_of_context(spark):
    rng = random.Random(6)
    words = ["the", "of", "a"] * 40 + [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(200)]
    texts += ["we drink tea", "they drink soup"] * 9
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(df.repartition(3))

    triples = Counter()
    for text in texts:
        marked = ["<", "<", *text.split(), ">"]
        triples.update(zip(marked, marked[1:], marked[2:], strict=False))
    pairs, after = Counter(), Counter()
    for (_, b, c), n in triples.items():
        pairs[b, c] += n if b == "<" else 1
    for _, c in pairs:
        after[c] += 1
    triples = {k: n for k, n in triples.items() if k[1] != "<"}
    followers = defaultdict(list)
    for gram, n in [*triples.items(), *pairs.items()]:
        followers[gram[:-1]].append(n)

    def discounts(counts):
        n = [max(1, sum(x == k for x in counts)) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3))]

    by_length = {n: discounts(x.values()) for n, x in ((1, after), (2, pairs), (3, triples))}
    cut = lambda n, size: by_length[size][min(n, 3)]

    def chance(gram):
        if len(gram) == 1:
            spare = sum(cut(n, 1) for n in after.values()) / len(pairs)
            return (after[gram[0]] - cut(after[gram[0]], 1)) / len(pairs) + spare / (len(after) + 1)
        lower, counts = chance(gram[1:]), followers.get(gram[:-1])
        if not counts:
            return lower
        n = (pairs if len(gram) == 2 else triples).get(gram, 0)
        return (n - cut(n, len(gram)) + sum(cut(x, len(gram)) for x in counts) * lower) / sum(counts)

    asked = [*texts, "we drink soup", "new drink tea", "the of new a"]
    got = _by_id(language_model.score(spark.createDataFrame(list(enumerate(asked)), df.schema), model))
    for i, text in enumerate(asked):
        marked = ["<", "<", *text.split(), ">"]
        want = sum(np.log10(chance(g)) for g in zip(marked, marked[1:], marked[2:], strict=False))
        assert got[i].score == pytest.approx(want)
    assert got[len(texts) - 2].score > got[len(texts)].score + 0.5  # "we" makes it tea
    for context in (("the", "of"), ("we", "drink"), ("w1", "the")):
        assert sum(chance((*context, w)) for w in [*after, "new"]) == pytest.approx(1)


def test_urls_follow_the_longest_rule(spark):
    found = [("http://a.com/x", "com/", "allow"), ("https://m.Example.com/en/1?x", "example.com/en/", "block"),
             ("https://www.example.com/en/1", "www.example.com/en/", "allow"), ("http://q.net/fr/", "net/fr/", "block"),
             ("http://notexample.com/en/", "com/", "allow")]
    odd = [(None, None), ("", None), ("no scheme.com/", None), ("http://a.com", None), ("ftp://b.org/x?" + "y" * 9999, None)]
    rows = [(i, u[0]) for i, u in enumerate([*found, *odd] * 4)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), trees=2).collect()
    assert len(got) == len(rows) and all(r.verdict in ("allow", "block") for r in got)
    for r in got:
        if r.page_id % 10 < 5:
            assert (r.rule, r.verdict) == found[r.page_id % 10][1:]
        else:
            assert r.rule is None
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_quotes_become_links(spark):
    # Made-up messages.
    rows = [(1, 0, "u", "How do I\nsort a list?"), (1, 1, "a", "> How do I\n> sort a list?\nCall sorted."),
            (1, 2, "u", "> > how do i\n>  Call   sorted.\nThanks"), (1, 3, "u", ">sort a LIST?\nSame question"),
            (1, 4, "u", "> nobody said this\nHm"),
            (1, 5, "a", "> Thanks\n>\n>>> sorted([2, 1])\n[1, 2]"), (2, 0, "u", None), (2, 1, "u", ""), (None, 0, "u", "> x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.turn): (r.root, r.depth, r.reply_to, r.text) for r in quotes.conversations(df).collect()}
    assert got == {
        (1, 0): (0, 0, None, "How do I\nsort a list?"), (1, 1): (0, 1, 0, "Call sorted."),
        (1, 2): (0, 2, 1, "Thanks"), (1, 3): (0, 1, 0, "Same question"), (1, 4): (4, 0, None, "> nobody said this\nHm"),
        (1, 5): (0, 3, 2, ">>> sorted([2, 1])\n[1, 2]"),
        (2, 0): (0, 0, None, None), (2, 1): (1, 0, None, ""), (None, 0): (0, 0, None, "> x")}
    assert quotes.conversations(df.union(df)).count() == 2 * len(rows)


def test_language_model_is_stored_in_little_room(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(600)]
    texts = [" ".join(rng.choices(words, k=500)) for _ in range(1200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.train(df.repartition(2))
    stored = sum(f.stat().st_size for f in Path(model.path.removeprefix("file://")).iterdir())
    assert stored < 3.5 * sum(map(len, texts))


def test_language_model_tells_words_of_any_length_apart():
    long = "x" * 70
    texts = [f"a A\x1fb a\x00 a\vb {long} {long}y {long[:64]} {long[:63]} {long[:8]} {long[:9]}\r\n", None, "é É a", " "]
    found, starts = language_model._tokens(texts, language_model._Hashes())
    words = [w for t in texts for w in ("<", *(t or "").encode().lower().split(), ">")]
    assert len(found) == len(words) and len(set(zip(found.tolist(), words, strict=True))) == len(
        set(found.tolist())) == len(set(words))
    assert [words[i] for i in starts[:-1]] == ["<"] * 4 and starts[-1] == len(words)
