"""Corpus jobs: each takes (spark, data_dir) and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import (
    bpe,
    cotraining,
    html_text,
    license_scan,
    mixing,
    near_dup,
    personal_data,
    rule_forest,
    token_links,
    url_rules,
    warc,
)
from lakeshore.llm.storage import new_folder
from lakeshore.sources.tables import read_table

#: Sites that the corpus leaves out, with the parts that it takes all the same: host, path and verdict.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their three-word shingles, one document of each kept."""
    like = near_dup.Likeness(shingle_words=3, percent=85)
    return near_dup.near_duplicates(read_table(spark, data_dir, "documents"), like)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it passes the limits and the isolation forest."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    verdicts = rule_forest.apply_quality_rules(docs, labels)
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC, normalise the archives and report what they hold."""
    folder = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{folder}/streams")
    warc.normalise_archives(spark, f"{folder}/streams", f"{folder}/records")
    held = warc.read_archives(spark, f"{folder}/records")
    return held.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless given.
    """
    tokenizer_file = tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode_documents(bpe.encode_documents(docs, tokenizer_file), tokenizer_file)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *(personal_data.count_kind("base_spans", kind).alias(f"n_{kind}") for kind in personal_data.RULES),
        F.sha2(personal_data.span_list(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("quality", "good")
    return cotraining.score_quality(read_table(spark, data_dir, "documents"), labels, cotraining.CoTraining())


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass and block of every use of a document in the mix of sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, mixing.Mix()).select("doc_id", "source", "mix_pass", "mix_block")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, site rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, spark.createDataFrame(SITE_RULES, url_rules.RULE_SCHEMA)).drop("url")


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer meet in every document.

    Both tokenizer files are in ``tokenizer_dir``, or else in the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = token_links.TokenizerPair.from_files(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return token_links.align_tokenizers(read_table(spark, data_dir, "documents"), tokenizers)
