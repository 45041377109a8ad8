"""Token links against a comparison of all token pairs, with the tokenizers' own libraries. Texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from lakeshore.llm import token_links
from lakeshore.llm.bpe import byte_of_character

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def links_of(texts: list[str | None], files: tuple[str, str]) -> tuple[list[tuple], Counter, dict]:
    first = tokenizers.Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_of, found = byte_of_character(), []

    def piece(i: int) -> bytes:
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [[bytes(byte_of[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]]
        if any(b"".join(side) != f" {text}".encode() for side in spelled if text):
            a, b, spelled = [], [], [[], []]
        ends = [[sum(map(len, side[: k + 1])) for k in range(len(side))] for side in spelled]
        spans = [[(end - len(t), end) for t, end in zip(*pair, strict=True)] for pair in zip(spelled, ends, strict=True)]
        links = [(i, j) for i, (s, e) in zip(a, spans[0], strict=True) for j, (t, f) in zip(b, spans[1], strict=True) if s < f and t < e]
        groups, low = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            sides = ([str(i) for i, end in zip(ids, side, strict=True) if low < end <= cut] for ids, side in zip((a, b), ends, strict=True))
            groups.append("|".join(map(",".join, sides)))
            low = cut
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts, most = Counter(link for row in found for link in row[3]), {}
    for (_, j), count in counts.items():
        most[j] = max(most.get(j, 0), count)
    rows = [(a, b, g, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), sha) for a, b, g, links, sha in found]
    return rows, counts, {pair: sum(pair in row[3] for row in found) for pair in counts}


def made_up_texts() -> list[str | None]:
    draw = random.Random(1)
    letters = "aé日́🙂 \n\t'9٣ǅ\xa0​-_s\U000e0001 ß"
    texts = [None, "", " ", "a▁b", "<|endoftext|> x", "<s> </s> <0x41>", "x" * 500, "the " * 300, "\x00\x01", "½ ﬁ", "  a", "a  "]
    texts += ["".join(draw.choice(letters) for _ in range(draw.randint(1, 40))) for _ in range(200)]
    return texts + ["the same words again"] * 150


@pytest.mark.parametrize("chunk_links", [200, 1 << 20])
def test_equals_all_pairs(spark, files, chunk_links):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = token_links.align_tokenizers(docs, token_links.TokenizerPair.from_files(*files), chunk_links=chunk_links)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == dict(enumerate(links_of(texts, files)[0]))


def test_pair_counts(spark, files):
    texts = made_up_texts()[-180:]
    docs = spark.createDataFrame([(None, text) for text in texts], SCHEMA)
    index = token_links.index_pairs(docs, token_links.TokenizerPair.from_files(*files), chunk_links=50)
    _, links, documents = links_of(texts, files)
    assert {(r["a"], r["b"]): (r["documents"], r["links"]) for r in token_links.pair_counts(index).collect()} == {
        pair: (documents[pair], links[pair]) for pair in links
    }


def test_empty_table_and_long_text(spark, files):
    pair = token_links.TokenizerPair.from_files(*files)
    assert token_links.align_tokenizers(spark.createDataFrame([], SCHEMA), pair).count() == 0
    long = token_links.align_tokenizers(spark.createDataFrame([(1, "word " * 400_000), (1, None)], SCHEMA), pair).collect()
    assert sorted((r["doc_id"], r["n_a"] > 0) for r in long) == [(1, False), (1, True)]
