"""Extra columns whose names the operators use themselves, and empty tables.  All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeshore.llm import bpe, html_text, license_scan, mixing, near_dup, personal_data, rule_forest, warc

TOKENIZER = "byte_bpe_50k.json"
CLASHING = [
    "proposals", "base_spans", "spans", "repeats", "start", "length", "reached", "tokens", "mix_pass", "mix_block", "mix_tokens",
    "token_ids", "decoded", "row", "kept", "score", "part", "terms", "n_words", "n_shingles", "component_id", "payload", "refers_to",
]
TEXTS = [
    (1, "Mail ann@example.org now, the mit license holds. " * 3), (2, None), (3, ""), (4, "Mail ann@example.org now, the mit license holds. " * 3),
    (5, "one two three four"),
]


@pytest.fixture(scope="module")
def plain(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    return docs.withColumns({"source": F.when(F.col("doc_id") > 1, "web"), "html": F.col("text"), "page_id": F.col("doc_id"), "url": F.lit("u")})


@pytest.fixture(scope="module")
def clashing(plain):
    return plain.withColumns({name: F.lit(f"own {name}") for name in CLASHING})


def operators():
    path = f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}"
    return {
        "find": lambda d: personal_data.find_personal_data(d).select("doc_id", "base_spans", "spans"),
        "duplicates": lambda d: near_dup.near_duplicates(d, near_dup.Likeness()).select("doc_id", "component_id", "kept"),
        "mix": lambda d: mixing.mix_sources(d, mixing.Mix()).select("doc_id", "mix_pass", "mix_block"),
        "tokens": lambda d: bpe.decode_documents(bpe.encode_documents(d, path), path).select("doc_id", "token_ids", "decoded"),
        "html": lambda d: html_text.extract_main_text(d).select("doc_id", "text"),
        "revisits": lambda d: warc.resolve_revisits(d).select("page_id", "payload", "refers_to"),
        "rules": rule_forest.text_statistics,
        "licenses": license_scan.scan_licenses,
    }


@pytest.mark.parametrize("name", ["find", "duplicates", "mix", "tokens", "html", "revisits", "rules", "licenses"])
def test_results_do_not_depend_on_other_columns(plain, clashing, name):
    apply = operators()[name]
    want = apply(plain)
    got = apply(clashing).select(*want.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert apply(clashing.limit(0)).count() == 0


def test_columns_of_documents_pass_through_redaction_and_mixing(clashing):
    for changed in (personal_data.redact(clashing), mixing.mix_sources(clashing, mixing.Mix(), with_places=False)):
        assert changed.columns == clashing.columns
        for row in changed.collect():
            assert all(row[name] == f"own {name}" for name in CLASHING)
