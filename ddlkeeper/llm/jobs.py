"""Runnable corpus jobs: each reads whole tables under ``data_dir`` and returns one digest row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ddlkeeper.llm import (alignment, decontaminate, language_model, languages, packing, phrases,
                            quality, repeats, simhash, token_counts, token_files, urls)
from ddlkeeper.llm.common import table, tokenizer_file
from ddlkeeper.session import new_run_dir


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality counts, whether the base rules reject it, and whether it is kept."""
    judged = quality.judge(table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *(F.col("quality")[c].alias(c) for c in counts),
        F.arrays_overlap("broken", F.array(*map(F.lit, quality.BASE_RULES))).alias("base_failed"),
        (F.size("broken") == 0).alias("kept"), "broken")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL with the rule that decides it, or the verdict of the fitted trees."""
    return urls.judge_urls(table(spark, data_dir, "pages"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Every document's size in bytes and tokens, and where ``limit`` tokens would cut it."""
    counts = token_counts.prefix_counts(
        table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), limit)
    return counts.select("doc_id", "n_bytes", "n_tokens",
                         (F.col("n_tokens") > limit).alias("over_limit"), "within_budget")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of every document lies in the training windows."""
    return packing.pack_documents(table(spark, data_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"), end_id=1).drop("ids")


def written_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids as coded files and reads each document back from them."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, path, with_ids=False).drop("ids")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document's text also stands in benchmark items, and in which."""
    found = decontaminate.find_items(table(spark, data_dir, "documents").select("doc_id", "text"),
                                     table(spark, data_dir, "benchmark"))
    of = F.col("contamination")
    return found.select(
        "doc_id", of["n_words"].alias("n_words"), of["n_hit"].alias("n_hit"),
        F.size(of["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(of["items"], ","), 256).alias("items_sha256"),
        (of["n_hit"] > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the first document of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document lie in passages that the corpus holds earlier, and what is left."""
    cleaned = repeats.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "removal.*")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document with a model of four fifths of them; the others are held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")


def tokenizer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document overlap, and how usual each overlap is."""
    return alignment.link_frequencies(table(spark, data_dir, "documents"),
                                      tokenizer_file("byte_bpe_50k.json"),
                                      tokenizer_file("piece_bpe_32k.model"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document as its text tells it, learnt from two thirds of the documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = languages.fit(docs.filter(~held_out))
    return languages.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
