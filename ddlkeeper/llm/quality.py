"""Rule-based text quality: a table of thresholds compiled into one projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddlkeeper.llm.common import SPACE_CLASS, let, words

#: Frequent function words of the languages in STOP_WORD_LANGUAGES.
STOP_WORDS = (
    "the and of to in is that it with for on as by be are was this "
    "der die das und ist von zu mit auf den ein eine nicht für im "
    "le la les de des du et un une que qui en pour dans est par "
    "el los las y es una por con para se del no su").split()
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


class Rule(NamedTuple):
    """A document breaks the rule when ``measure`` lies outside [least, most]."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Measures are ratios per word, but for dup_line_ratio, which is per line that has a word.
RULES = (
    Rule("too_few_words", "n_words", least=50),
    Rule("repeated_phrases", "repeat_ratio", most=0.5),
    Rule("word_length", "mean_word_length", least=2.5, most=12),
    Rule("symbols", "symbol_ratio", most=0.1),
    Rule("exclamations", "exclamation_ratio", most=0.2),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
    Rule("no_running_text", "stop_word_ratio", least=0.03),
)
#: Rules that decide ``base_failed``.
BASE_RULES = ("too_few_words", "repeated_phrases")


def _occurrences(text: Column, characters: str) -> Column:
    """How many of the given ASCII characters a text holds; a text without them is only scanned."""
    kept = sum((F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters),
               F.lit(0))
    return F.octet_length(text) * len(characters) - kept


def _repeated_words(found: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Sorting the windows' hashes makes equal windows neighbours; their positions are
    sorted again, and each adds the words up to the next one, three at most.
    """
    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(
            F.lit(3), F.coalesce(F.get(at, k + 1), p + 3) - p))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    def repeated(w: Column) -> Column:
        """w: the words' hashes."""
        keyed = F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("window"), i.alias("at")))
        equal = lambda a, b: F.coalesce(a["window"] == b["window"], F.lit(False))
        marked = let(F.sort_array(keyed), lambda s: F.filter(s, lambda x, k: equal(
            x, F.get(s, k + 1)) | equal(x, F.get(s, k - 1))))
        return let(F.sort_array(F.transform(marked, lambda x: x["at"])), covered)

    return F.when(F.size(found) < 4, F.lit(0).cast("long")).otherwise(
        let(F.transform(found, lambda x: F.xxhash64(x)), repeated))


def _has_stop_words(docs: DataFrame, lang: str) -> Column:
    """Whether the list of function words covers a document's language; region codes are ignored."""
    if lang not in docs.columns:
        return F.lit(False)
    return F.lower(F.regexp_extract(F.col(lang), "^[A-Za-z]*", 0)).isin(*STOP_WORD_LANGUAGES)


def measures(text: Column, has_stop_words: Column) -> Column:
    """A struct of counts and ratios of a whole text; a null text counts as empty, with all of them 0.

    ``stop_word_ratio`` is null unless ``has_stop_words``.
    """
    body = F.coalesce(text, F.lit(""))
    stop_words = [*STOP_WORDS, *(x.capitalize() for x in STOP_WORDS)]
    has_word = f"[^{SPACE_CLASS[1:]}"
    lines = let(F.filter(F.split(body, "\n"), lambda x: x.rlike(has_word)),
                lambda x: F.struct(F.size(x).alias("all"),
                                   (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    of_words = let(words(body), lambda w: F.struct(
        F.size(w).alias("n_words"),
        _repeated_words(w).alias("n_repeat_words"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        F.size(F.filter(w, lambda x: x.isin(stop_words))).alias("n_stop_words")))
    counts = F.struct(
        of_words.alias("w"), lines.alias("l"),
        _occurrences(body, "#*$%&|<>").alias("n_symbols"),
        _occurrences(body, "!").alias("n_exclamations"))

    def named(c: Column) -> Column:
        w, lines_ = c["w"], c["l"]
        per_word = lambda x: F.coalesce(F.try_divide(x, w["n_words"]), F.lit(0.0))
        return F.struct(
            *(w[k].cast("long").alias(k) for k in ("n_words", "n_repeat_words", "word_chars")),
            c["n_symbols"].cast("long").alias("n_symbols"),
            lines_["dup"].cast("long").alias("n_dup_lines"),
            per_word(w["n_repeat_words"]).alias("repeat_ratio"),
            F.when(has_stop_words, per_word(w["n_stop_words"])).alias("stop_word_ratio"),
            per_word(w["word_chars"]).alias("mean_word_length"),
            per_word(c["n_symbols"]).alias("symbol_ratio"),
            per_word(c["n_exclamations"]).alias("exclamation_ratio"),
            F.coalesce(F.try_divide(lines_["dup"], lines_["all"]), F.lit(0.0)).alias(
                "dup_line_ratio"))

    return let(counts, named)


def broken_rules(quality: Column, rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a text with these measures breaks; a null measure breaks none."""
    def breach(r: Rule) -> Column:
        x = quality[r.measure]
        out = F.lit(False)
        if r.least is not None:
            out = out | (x < r.least)
        if r.most is not None:
            out = out | (x > r.most)
        return F.when(out, F.lit(r.name))

    return F.array_compact(F.array(*map(breach, rules)))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text",
          lang: str = "lang") -> DataFrame:
    """``docs`` with its measures (``quality``) and the names of the rules it breaks (``broken``).

    The rules become one array expression over the measures; an empty array
    means that the document passes.  Every row of ``docs`` is returned, repeated
    rows included; columns named ``quality`` or ``broken`` are replaced.  Function
    words are judged only where column ``lang`` names a language of STOP_WORD_LANGUAGES.
    """
    return docs.withColumn("quality", measures(F.col(text), _has_stop_words(docs, lang))).withColumn(
        "broken", broken_rules(F.col("quality"), rules))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, lang: str = "lang") -> DataFrame:
    """The documents that break no rule, with their columns as they were.

    The filter is one expression that measures each text once.
    """
    found = measures(F.col("text"), _has_stop_words(docs, lang))
    return docs.filter(F.size(let(found, lambda q: broken_rules(q, rules))) == 0)
