"""Finds license statements by an exact set-similarity join with templates.

A text block matches a template when it contains nearly all of the template's
distinct words.  Template words are ordered by how often they occur in the
whole corpus, rarest first.  A block can only match if it holds one of the
template's few rarest words (prefix filter) and if enough of its words stand
around that one (count filter); only then are all blocks there compared.  Fixed phrases are reported wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathweave.llm.words import NOT_ALPHANUMERIC, Words, as_bytes, hash_word, text_groups

#: Phrases that count as a license statement word for word.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Usual wordings of license statements.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "Released under the BSD License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

RESULT = "struct<n_words: long, n_base: long, first_word: long, last_word: long, base_labels: string, labels: string, score: double>"
_KINDS = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def _hashes(text: str) -> np.ndarray:
    return Words([text.encode()], NOT_ALPHANUMERIC).hashes


def word_counts(docs: DataFrame, text: str, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each of a few hashed words occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            texts = as_bytes(batch.column(0))
            for begin, end in text_groups(texts):
                hashes = Words(texts[begin:end], NOT_ALPHANUMERIC).hashes
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                totals += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(vocabulary)), pa.int32()), pa.array(totals)], ["word", "n"])

    counts = docs.select(text).mapInArrow(run, "word int, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return dict.fromkeys(vocabulary.tolist(), 0) | {int(vocabulary[r["word"]]): r["n"] for r in counts.collect()}


class Templates:
    """Templates indexed by their rarest words."""

    def __init__(self, templates: list[tuple[str, str]], counts: dict[int, int], percent: int):
        self.sets = []
        self.index: dict[int, list[int]] = {}
        for label, text in templates:
            hashes = _hashes(text)
            ordered = sorted(set(hashes.tolist()), key=lambda w: (counts[w], w))
            needed = -(-percent * len(ordered) // 100)
            for word in ordered[: len(ordered) - needed + 1]:
                self.index.setdefault(word, []).append(len(self.sets))
            self.sets.append((label, frozenset(ordered), needed, len(hashes)))
        self.prefixes = np.array(sorted(self.index), dtype=np.uint64)

    def match(self, words: np.ndarray) -> dict[str, float]:
        """Labels of the templates that some block of the text contains, with the share contained.

        For a template of n words, blocks are 2n words long and start at
        every word.
        """
        found: dict[str, float] = {}
        compared: dict[int, int] = {}
        for at in np.flatnonzero(np.isin(words, self.prefixes)).tolist():
            for number in self.index[int(words[at])]:
                label, template, needed, span = self.sets[number]
                first = max(0, at - 2 * span + 1, compared.get(number, 0))
                compared[number] = at + 1
                around = words[first : at + 2 * span].tolist()
                if len(template.intersection(around)) < needed:
                    continue
                shared = max((len(template.intersection(around[i : i + 2 * span])) for i in range(at + 1 - first)), default=0)
                if shared >= needed:
                    found[label] = max(found.get(label, 0.0), shared / len(template))
        return found


def scan_licenses(docs: DataFrame, text: str = "text", templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES, percent: int = 90):
    """A column function: the license statements of a text as a struct.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, first
    and last place of the fixed phrases; ``base_labels`` and ``labels``:
    what the phrases, and phrases and templates together, say; ``score``: the
    largest share of a template that the text contains, 1 for a phrase.  A
    null or empty text has no words and no labels.  The corpus is read once
    here to order the template words, whose number does not grow with it.
    """
    vocabulary = np.unique(np.concatenate([_hashes(t) for _, t in templates]))
    index = Templates(templates, word_counts(docs, text, vocabulary), percent)
    wanted = [(label, [np.uint64(hash_word(w)) for w in phrase.split()]) for label, phrase in phrases.items()]

    @F.arrow_udf(RESULT)
    def scan(column: pa.Array) -> pa.Array:
        texts, rows = as_bytes(column), []
        for begin, end in text_groups(texts):
            words = Words(texts[begin:end], NOT_ALPHANUMERIC)
            places: dict[int, list[tuple[int, str]]] = {}
            for label, phrase in wanted:
                starts = np.flatnonzero(words.hashes == phrase[0])
                for step, word in enumerate(phrase[1:], 1):
                    starts = starts[starts + step < len(words.hashes)]
                    starts = starts[words.hashes[starts + step] == word]
                texts_of = np.searchsorted(words.offsets, starts, side="right") - 1
                for start, i in zip(starts.tolist(), texts_of.tolist()):
                    if start + len(phrase) <= words.offsets[i + 1]:
                        places.setdefault(i, []).append((start - int(words.offsets[i]), label))
            rare = np.flatnonzero(np.isin(words.hashes, index.prefixes))
            candidates = set((np.searchsorted(words.offsets, rare, side="right") - 1).tolist())
            for i in range(len(words)):
                found = index.match(words.of(i)) if i in candidates else {}
                own = places.get(i, [])
                base = {label for _, label in own}
                starts = [start for start, _ in own]
                n_words = int(words.offsets[i + 1] - words.offsets[i])
                score = 1.0 if base else max(found.values(), default=0.0)
                rows.append((n_words, len(own), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | set(found))), score))
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _KINDS)], fields=list(_KINDS)) if rows else pa.array([], _KINDS)

    return scan
