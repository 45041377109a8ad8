"""License notices in whole texts by an exact set-similarity join.

A text block matches a license template when it holds at least a set share of
the template's distinct words.  Words are ordered by how many documents of the
corpus hold them, rarest first.  A matching block must then hold one of the few
rarest words of the template, so only blocks around those words are looked at;
blocks with too few words, or with too many gaps among the template's rarest
words, are dropped before the full comparison.

For a template of ``n`` words a block is a run of ``2n`` words that starts at a
multiple of ``n``: every passage of up to ``n`` words lies whole in some block,
however its lines are wrapped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm import words

_RULE = words.WordRule(words.PUNCTUATION, fold_case=True)

#: Phrases that name a license by themselves, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening sentences of well-known license notices.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
    "compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "creative-commons": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "reserved": "All rights reserved",
    "unlicense": "This is free and unencumbered software released into the public domain",
}


def _hashes(text: str) -> np.ndarray:
    return words.words_of([text.encode()], _RULE)[0]


@dataclass(frozen=True)
class _Template:
    label: str
    length: int
    ordered: np.ndarray  # distinct words, rarest in the corpus first
    needed: int

    @property
    def prefix(self) -> np.ndarray:
        """The rarest words, one of which every matching block holds."""
        return self.ordered[: len(self.ordered) - self.needed + 1]


def template_frequencies(docs: DataFrame, templates: Mapping[str, str], text: str = "text") -> dict[int, int]:
    """Number of documents that hold each template word, over all of ``docs``.

    The result is as large as the templates' vocabulary, not the corpus.
    """
    vocabulary = np.unique(np.concatenate([_hashes(t) for t in templates.values()]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, texts in words.text_groups(batch.column(0)):
                hashes, _, bounds = words.words_of(texts, _RULE)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hits = np.flatnonzero(vocabulary[at] == hashes)
                row = np.searchsorted(bounds, hits, side="right")
                held = np.unique(row * len(vocabulary) + at[hits]) % len(vocabulary)
                totals += np.bincount(held, minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(totals)], ["word", "documents"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(run, "word long, documents long")
    found = {r["word"]: r["n"] for r in counted.groupBy("word").agg(F.sum("documents").alias("n")).collect()}
    return {int(w): found.get(k, 0) for k, w in enumerate(vocabulary)}


def scan_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = 0.8,
) -> DataFrame:
    """Find license phrases and template blocks in every document.

    Returns the id; ``n_words``; ``n_base``, the places where the words of a
    phrase stand together; ``first_word`` and ``last_word``, the smallest and
    largest word index where one starts (null without any); ``base_labels`` of
    the phrases and ``labels`` of phrases and templates, sorted and joined by
    commas; ``score``, 1 with a phrase, else the largest share of a template
    that a matching block holds, else 0.  A null text counts as an empty one.
    """
    frequencies = template_frequencies(docs, templates, text)
    compiled = []
    for label, body in templates.items():
        found = _hashes(body)
        ordered = np.array(sorted({int(w) for w in found}, key=lambda w: (frequencies[w], w)), np.uint64)
        compiled.append(_Template(label, len(found), ordered, math.ceil(containment * len(ordered) - 1e-9)))
    sought = [(_hashes(p), label) for p, label in phrases.items()]
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    names = [id_column, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.text_groups(batch.column(1)):
                hashes, _, bounds = words.words_of(texts, _RULE)
                places = _phrase_places(hashes, bounds, sought)
                blocks = _template_blocks(hashes, bounds, compiled)
                rows = [_summary(int(bounds[k + 1] - bounds[k]), places.get(k, []), blocks.get(k, {})) for k in range(len(texts))]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *columns], names)

    return source.mapInArrow(
        run,
        f"`{id_column}` {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def _summary(n_words: int, places: list[tuple[int, str]], blocks: dict[str, float]) -> tuple:
    starts = [start for start, _ in places]
    named = {label for _, label in places}
    score = 1.0 if places else max(blocks.values(), default=0.0)
    first, last = (min(starts), max(starts)) if starts else (None, None)
    return n_words, len(places), first, last, ",".join(sorted(named)), ",".join(sorted(named | set(blocks))), score


def _phrase_places(hashes: np.ndarray, bounds: np.ndarray, sought: list) -> dict[int, list[tuple[int, str]]]:
    """Per text, the word index and label of every place where a phrase's words stand together."""
    found: dict[int, list[tuple[int, str]]] = {}
    for phrase, label in sought:
        size = max(len(hashes) - len(phrase) + 1, 0)
        here = np.ones(size, bool)
        for k, word in enumerate(phrase):
            here &= hashes[k : k + size] == word
        for at in np.flatnonzero(here):
            row = int(np.searchsorted(bounds, at, side="right")) - 1
            if at + len(phrase) <= bounds[row + 1]:
                found.setdefault(row, []).append((int(at - bounds[row]), label))
    return found


def _template_blocks(hashes: np.ndarray, bounds: np.ndarray, templates: list[_Template]) -> dict[int, dict[str, float]]:
    """Per text, the matching templates and the largest share of each that a block holds."""
    found: dict[int, dict[str, float]] = {}
    rare = np.unique(np.concatenate([t.prefix for t in templates])) if templates else hashes[:0]
    hits = np.flatnonzero(np.isin(hashes, rare))
    for template in templates:
        size = template.length
        prefix, rest = template.prefix, template.ordered[len(template.prefix) :]
        checked = set()
        for at in hits[np.isin(hashes[hits], prefix)]:
            row = int(np.searchsorted(bounds, at, side="right")) - 1
            block = int(at - bounds[row]) // size
            for start in (block - 1, block):
                if start < 0 or (row, start) in checked:
                    continue
                low = bounds[row] + start * size
                inside = hashes[low : min(low + 2 * size, bounds[row + 1])]
                checked.add((row, start))
                # Too few words for a match, or so few of the rarest that all the others can't make up for it.
                if len(inside) < template.needed:
                    continue
                held = int(np.isin(prefix, inside).sum())
                if held + len(rest) < template.needed:
                    continue
                held += int(np.isin(rest, inside).sum())
                if held >= template.needed:
                    share = held / len(template.ordered)
                    labels = found.setdefault(row, {})
                    labels[template.label] = max(share, labels.get(template.label, 0.0))
    return found
