"""Corpus operators against brute force, round trips and hand-worked cases.

All texts, addresses, numbers and keys are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import (
    bpe,
    cotraining,
    fingerprint,
    html_text,
    license_scan,
    mixing,
    near_dup,
    personal_data,
    rule_forest,
    warc,
)

DOCS = "doc_id long, text string"
VOCABULARY = ["river", "stone", "cloud", "light", "north", "paper", "seven", "train", "under", "voice", "water", "young"]


def prose(seed: int, words: int) -> list[str]:
    chosen = random.Random(seed)
    return [chosen.choice(VOCABULARY) + str(chosen.randint(0, 9)) for _ in range(words)]


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    return [None, "", " \t\n", "one", "Ünï çödé 日本 text", "x" * 70_000, "a b " * 20_000, "same text here", "same text here"]


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    texts = list(odd_texts)
    for group in range(6):
        base = prose(group, 60)
        for edit in range(8):
            copy = list(base)
            for k in range(edit):
                copy[(k * 17) % 60] = f"edit{edit}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[k : k + 3]) for k in range(max(len(found) - 2, 1))} if found else set())
    part = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                part = [part[b] if p == part[a] else p for p in part]
    want = {d: (len(sets[d]), min(e for e in range(len(texts)) if part[e] == part[d])) for d in range(len(texts))}
    got = near_dup.near_duplicates(docs, near_dup.Likeness(3, 85)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_near_duplicates_of_nothing(spark):
    assert near_dup.near_duplicates(spark.createDataFrame([], DOCS), near_dup.Likeness()).count() == 0


def test_personal_data_rules_match_plain_patterns(spark, odd_texts):
    # Made-up fragments in random order, so that matches touch, nest and break off.
    parts = ["1", "255", "256", ".", "-", " ", "+", "(", "a", "b.c", "@", "%", "4111111111111111", "é", "+1 (212) 555-0100", "1.2.3.4"]
    chosen = random.Random(5)
    texts = odd_texts + ["".join(chosen.choices(parts, k=20)) for _ in range(400)]
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+){3}", r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def valid(kind: int, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        return [True, kind == 1 and all(int(p) < 256 for p in value.split(".")), 14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15][kind]

    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS))
    for row in found.collect():
        text = texts[row["doc_id"]] or ""
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid(k, m[0]))
        assert [(s["start"], s["kind"], s["end"]) for s in row["base_spans"]] == want
        assert set(row["base_spans"]) <= set(row["spans"])


def test_redaction_replaces_spans_and_nothing_else(spark):
    key = "0123456789abcdef0123456789abcdef01234567"  # made up
    rows = [(1, f"Mail ann@example.org or 10.0.0.1 now. token = {key} end"), (2, "nothing here"), (3, None)]
    got = dict(personal_data.redact(spark.createDataFrame(rows, DOCS)).collect())
    assert got == {1: "Mail [EMAIL] or [IP] now. token = [SECRET] end", 2: "nothing here", 3: None}


def test_keys_that_hold_a_card_number_are_redacted_whole(spark):
    # Made-up keys; the digits in them pass the check of card numbers.
    keys = ["ab12cd4111111111111111ef0123456789abcdef", "4111111111111111ef0123456789abcdefab12cd", "ef0123456789abcdefab12cd4111111111111111"]
    docs = spark.createDataFrame([(k, f"token = {key} end") for k, key in enumerate(keys)], DOCS)
    for row in personal_data.find_personal_data(docs).collect():
        assert [s["value"] for s in row["base_spans"]] == ["4111111111111111"]
        assert keys[row["doc_id"]] in [s["value"] for s in row["spans"]]
    assert dict(personal_data.redact(docs).collect()) == {0: "token = [SECRET] end", 1: "token = [CARD] end", 2: "token = [SECRET] end"}


def test_tokens_match_the_library_and_decode_to_the_text(spark, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    library = tokenizers.Tokenizer.from_file(path)
    texts = odd_texts + ["it's <|endoftext|> done", "aaaa" * 9, "tabs\t\tand   spaces \n\n end ", "===---___" * 4]
    encoded = bpe.encode_documents(spark.createDataFrame(list(enumerate(texts)), DOCS), path)
    for row in bpe.decode_documents(encoded, path).collect():
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text


def test_fingerprints_follow_the_share_of_common_text(spark):
    first, second = (" ".join(prose(seed, 3000)) for seed in (1, 2))
    rows = [(1, first, first), (2, first, first[: len(first) // 2] + second[: len(first) // 2]), (3, first, second), (4, None, ""), (5, "ab", "cd")]
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string")
    made = fingerprint.add_fingerprints(docs, fingerprint.entropy_rarity(docs, "a"), {"a": "left", "b": "right"})
    got = {r["doc_id"]: r["near"] for r in made.select("doc_id", fingerprint.fingerprint_likeness("left", "right").alias("near")).collect()}
    assert got[1] == got[4] == 1 and got[3] < 0.2 < 0.35 < got[2] < 0.8 and got[5] == 0


def test_short_texts_compare_alike_on_either_side_of_a_size():
    first, second = (" ".join(prose(seed, 600)).encode() for seed in (1, 2))
    sizes = [*range(120, 301, 6), 1000, fingerprint.SHORT_TEXT - 8, fingerprint.SHORT_TEXT, 2500]
    rarity = np.arange(fingerprint.STEPS + 1)
    for size in sizes:
        text, half, longer, other = fingerprint.fingerprints(
            [first[:size], first[: size - size // 2] + second[: size // 2], first[: size + 12], second[:size]], rarity
        )
        assert fingerprint.likeness(text, longer) > 0.8
        assert 0.3 < fingerprint.likeness(text, half) < 0.75
        assert fingerprint.likeness(text, other) < 0.3


def test_window_entropy_matches_its_definition():
    data = np.frombuffer(" ".join(prose(3, 40)).encode(), np.uint8)
    for at, step in enumerate(fingerprint.entropy_steps(data)):
        share = np.unique(data[at : at + fingerprint.WINDOW], return_counts=True)[1] / fingerprint.WINDOW
        assert abs(step / fingerprint.STEPS + (share * np.log2(share)).sum() / 6) < 0.003


def test_article_text_without_the_rest_of_the_page():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar"><nav><a href=/>Home</a></nav>
    <div id="cookie-notice">We use cookies.</div><div class="post"><h1>Big &amp; small</h1><p>First  line,<br>with text&nbsp;here.<p><b>Second</b> one.
    <div class="ad">Buy!</div></div><ol class="comments"><li>Nice post, really, it was so good to read, thanks!</li></ol><footer>2020</footer></body></html>"""
    assert html_text.main_text(page) == "Big & small\n\nFirst line, with text here.\n\nSecond one."
    assert [html_text.main_text(p) for p in ("", "<nav>Menu</nav>", "plain & text", "<p>cut off &am")] == ["", "", "plain & text", "cut off &am"]


def test_labels_and_links_do_not_exclude_the_article():
    body = "<p>First line, with some text here.</p><p>Second one, which is longer.</p>"
    want = "First line, with some text here.\n\nSecond one, which is longer."
    menu, end = "<nav><a href=/>Home</a></nav>", "<footer>2020</footer>"
    reply = "<ol class=comment-list><li><article class=comment-body><p>Nice post, really, it was so good to read, thanks!</p></article></li></ol>"
    for page in (
        f'<article class="post category-reviews">{body}</article>', f'<article class="social widget">{body}</article>',
        f'<div class="post category-reviews">{body}</div><p><a href=#>Top</a></p>', f'<div class="elementor-widget-container">{body}</div><p><a href=#>Top</a></p>',
        f'<main><div class="elementor-widget-container">{body}</div>{reply}</main>', f'<div class="widget"><article>{body}</article></div>',
        f'<main><article class="reviews">{body}<div class="ad">Buy!</div></article>{reply}</main>',
    ):
        assert html_text.main_text(menu + page + end) == want, page
    links = "<h2><a href=#a>Part</a></h2><ul><li><a href=/s>A source</a></li></ul>"
    assert html_text.main_text(f"{menu}<article>{body}{links}</article>{end}") == f"{want}\n\nPart\n\nA source"
    for around in ('<form id="page" method=post>{}</form>', '<div data-title="The hidden city">{}</div>', '<article title="hidden">{}</article>'):
        assert html_text.main_text(around.format(f"{menu}<div class=post>{body}</div>{end}")) == want
    asked = "<form class=search>Search all posts: <input name=q></form>"
    for gone in (asked, "<div hidden>Not shown.</div>", "<p aria-hidden='true'>Not shown.</p>", '<p style="color:red; display: none">Not shown.</p>'):
        assert html_text.main_text(f"{menu}<div class=post>{body}{gone}</div>{gone}{end}") == want
    formula = "<math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></semantics></math>"
    assert html_text.main_text(f"<p>Let {formula}, so that it holds.</p>") == "Let x=1, so that it holds."


def test_archives_return_every_page(spark, tmp_path):
    long = "<p>" + "päge " * 300
    rows = [(1, "http://a/1", long), (2, None, long), (3, "http://a/ 3\r\nX: y", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", "a\r\n\r\nb\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"file://{tmp_path}/streams")
    assert warc.normalise_archives(spark, f"file://{tmp_path}/streams", f"file://{tmp_path}/records") == len(rows)
    got = {r["page_id"]: r for r in warc.read_archives(spark, f"file://{tmp_path}/records").collect()}
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row["refers_to"] == (3 if page_id < 3 else None)
        assert row["payload"] is None if page_id < 3 else bytes(row["payload"]) == payload


def test_rule_counts_match_plain_python(spark, odd_texts):
    texts = odd_texts + [" ".join(prose(1, 30) * 2 + prose(2, 9)), "a b\n\na b\n \nA b # * <x>"]
    for row in rule_forest.text_statistics(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect():
        text = texts[row["doc_id"]] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(found[k : k + 8]) for k in range(len(found) - 7)] if len(found) < 1000 else []
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"]) == want
        assert len(found) >= 1000 or row["n_repeat_words"] == len(repeated)


def quality_rows(spark):
    good = [(k, " ".join(prose(k, 80)) + ".", 1) for k in range(300)]
    bad = [(300 + k, " ".join(w + "%%$$" for w in prose(k, 80)), 0) for k in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int").withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string")})
    return rows.drop("quality"), rows.where("doc_id % 2 = 0").select("doc_id", "quality")


def test_rule_forest_rejects_unseen_bad_documents(spark):
    docs, labels = quality_rows(spark)
    unseen = rule_forest.apply_quality_rules(docs, labels).where("doc_id % 2 = 1").collect()
    right = [r["kept"] == (r["doc_id"] < 300) for r in unseen]
    assert sum(right) >= 0.95 * len(right)


def test_cotraining_scores_unseen_documents(spark):
    docs, labels = quality_rows(spark)
    unseen = cotraining.score_quality(docs, labels.withColumnRenamed("quality", "good"), cotraining.CoTraining()).where("doc_id % 2 = 1").collect()
    right = [r["kept"] == (r["doc_id"] < 300) for r in unseen]
    assert len(unseen) == 180 and sum(right) >= 0.95 * len(right)


def test_cotraining_learns_from_all_documents_without_a_label(spark, monkeypatch):
    docs, labels = quality_rows(spark)
    copies = docs.crossJoin(spark.range(1, 21)).withColumn("doc_id", F.col("doc_id") + 1000 * F.col("id")).drop("id")
    learned, fit = [], cotraining._fit

    def counted(rows, view):
        learned.append(rows.count())
        return fit(rows, view)

    monkeypatch.setattr(cotraining, "_fit", counted)
    scores = cotraining.score_quality(docs.unionByName(copies), labels.withColumnRenamed("quality", "good"), cotraining.CoTraining())
    assert scores.count() == 21 * 360
    assert min(learned[2:]) > 0.9 * 20 * 360


def test_license_places_and_templates(spark, odd_texts):
    wrapped = license_scan.TEMPLATES["mit"].replace(" ", "\n * ")
    texts = odd_texts + ["Under the MIT-License and the mit license.", "x " * 500 + wrapped, "the apache helicopter license"]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    first = len(odd_texts)
    assert tuple(got[first])[1:] == (8, 2, 2, 6, "mit", "mit", 1.0)
    assert (got[first + 1]["base_labels"], got[first + 1]["labels"], got[first + 1]["score"]) == ("", "mit", 1.0)
    assert all(got[k]["labels"] == "" and got[k]["first_word"] is None for k in [*range(first), first + 2])


def test_mix_uses_every_document_and_flattens_sources(spark):
    rows = [(k, " ".join(prose(k, 50)), "big" if k < 1600 else "small" if k < 1990 else None) for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = mixing.mix_sources(docs, mixing.Mix(most_repeats=1.5, block_tokens=10_000))
    count = {r["source"]: (r["uses"], r["documents"]) for r in used.groupBy("source").agg(F.count("*").alias("uses"), F.countDistinct("doc_id").alias("documents")).collect()}
    assert count["big"] == (1600, 1600) and count["small"][1] == 390 and count[None][1] == 10
    assert 390 < count["small"][0] < 1.5 * 390
    sizes = [r["count"] for r in used.groupBy("mix_block").count().collect()]
    assert max(sizes) < 1.3 * 10_000 / 51
    assert mixing.mix_sources(docs.limit(0), mixing.Mix()).count() == 0
