"""Detect licenses with an exact set-similarity join of text blocks and notices, using only built-in Spark expressions.

A passage matches a template if it contains at least a threshold fraction of the template's distinct words and is no
longer than the template's length divided by that threshold. Texts are split into overlapping blocks so that each
passage fits entirely within one. The join of blocks and templates follows Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008): with words sorted by ascending corpus frequency, a match must share one of the
template's first few words (prefix filter), have enough words (length filter), and have enough words remaining after
the first shared one (positional filter). Only blocks returned by the join are then searched for their best passage.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.llm.tables import select_id_and_text, text_key
from tracklore.operators.joins import broadcast_if_small
from tracklore.sources.scratch import materialize

# Matches a sequence of digits, lowercase a-z and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maps each phrase to its license label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs for the short names and standard notices of common licenses.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    ("gpl", "Licensed under the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", "This project is licensed under the MIT License"),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_NOTICE_COLUMNS = ("template", "label", "needed", "span", "wanted")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    stride: int = 48,
) -> DataFrame:
    """Find license phrases and notices in each text, ignoring ASCII case and punctuation.

    Blocks of ``2 * stride`` words start every ``stride`` words, so a notice of up to ``stride`` words fits entirely
    within some block, regardless of line breaks. Returns one row per input row, with these columns:

    - ``doc_id``, ``n_words``: the document's id and word count.
    - ``n_base``: the number of phrase matches.
    - ``first_word``, ``last_word``: zero-based start offsets of the first and last phrase match, or null if none.
    - ``base_labels``: the labels of the matched phrases.
    - ``labels``: the sorted labels of both phrase and template matches.
    - ``score``: the highest containment; 1 for a phrase match and 0 if nothing matches.
    - ``matches``: every (block, template) pair with a passage whose containment is at least ``threshold``.

    Null texts are treated as empty, and long texts are not truncated. Rows with null or duplicate ids are scanned
    independently, other columns are ignored, and an empty input gives an empty result.
    """
    notices = [(label, tokenize_words(text)) for label, text in templates]
    if (
        not 0 < threshold <= 1
        or not notices
        or not all(0 < len(words) <= stride for _, words in notices)
    ):
        raise ValueError(
            "the threshold lies in (0, 1], and there are templates, each of 1 to `stride` words"
        )
    vocabulary = sorted({word for _, words in notices for word in words})
    scanned = materialize(_scan_texts(docs, phrases, vocabulary, stride))
    blocks = scanned.select(
        "row", "key", F.posexplode("blocks").alias("block", "terms")
    )

    candidates = materialize(
        containment_join(
            blocks, notices, _sort_by_block_frequency(blocks, vocabulary), threshold
        ).drop("terms")
    )
    matches = _best_passages(docs, candidates, stride)
    match = F.struct(
        (F.col("block").cast("bigint") * stride).alias("first_word"),
        "template",
        "label",
        "containment",
    )
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    results = scanned.join(matches_by_row, "row", "left").withColumn(
        "matches", F.coalesce("matches", F.array())
    )
    return results.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        F.sort_array(F.array_distinct("places.label")).alias("base_labels"),
        F.sort_array(F.array_union("places.label", "matches.label")).alias("labels"),
        F.greatest(
            (F.size("places") > 0).cast("double"), F.array_max("matches.containment")
        ).alias("score"),
        "matches",
    )


def tokenize_words(text: str) -> list[str]:
    """Tokenize a template or phrase with the same rules used for documents."""
    return re.findall(
        WORD,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def containment_join(
    blocks: DataFrame,
    notices: Sequence[tuple[str, list[str]]],
    term_order: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Join each block to every notice (``template``, ``label``) for which it meets the containment threshold.

    A block's distinct words (``terms``) must include at least ``needed`` of the notice's distinct words (``wanted``).
    ``span`` is the maximum length of a matching passage, in words. ``term_order`` must contain every word in the
    notices. Any order gives the same result, but putting rare words first produces the fewest candidate pairs.
    """
    rank = {word: i for i, word in enumerate(term_order)}
    notice_terms = [sorted(set(words), key=rank.get) for _, words in notices]
    min_overlaps = [
        math.ceil(round(threshold * len(words), 9)) for words in notice_terms
    ]
    prefixes = [
        words[: len(words) - overlap + 1]
        for words, overlap in zip(notice_terms, min_overlaps)
    ]
    max_spans = [math.floor(round(len(words) / threshold, 9)) for _, words in notices]
    rows = [
        F.struct(
            *map(F.lit, (i, label, min_overlaps[i], max_spans[i])),
            _array_literal(notice_terms[i]),
            _array_literal(prefixes[i])
        )
        for i, (label, _) in enumerate(notices)
    ]
    index = (
        blocks.sparkSession.range(1, numPartitions=1)
        .select(F.inline(F.array(*rows)))
        .toDF(*_NOTICE_COLUMNS, "prefix")
    )
    index = index.select(
        *_NOTICE_COLUMNS, F.posexplode("prefix").alias("wanted_at", "term")
    )

    probes = blocks.filter(
        F.arrays_overlap("terms", _array_literal(sorted(set().union(*prefixes))))
    )
    probes = probes.withColumn(
        "terms", F.array_intersect(_array_literal(term_order), "terms")
    )
    probes = probes.select("*", F.posexplode("terms").alias("found_at", "term"))
    length_filter = F.size("terms") >= F.col("needed")
    positional_filter = F.least(
        F.size("terms") - F.col("found_at"), F.size("wanted") - F.col("wanted_at")
    ) >= F.col("needed")
    candidates = probes.join(F.broadcast(index), "term").filter(
        length_filter & positional_filter
    )

    # A pair can join on several prefix terms. Deduplicate by keeping only the row for its first shared term.
    shared_terms = F.array_intersect("wanted", "terms")
    verified = candidates.filter(
        (F.size(shared_terms) >= F.col("needed"))
        & (F.get(shared_terms, 0) == F.col("term"))
    )
    return verified.select(*blocks.columns, *_NOTICE_COLUMNS)


def _best_passages(docs: DataFrame, pairs: DataFrame, stride: int) -> DataFrame:
    """Keep (block, template) pairs where a single passage meets the minimum overlap, adding the best ``containment``."""
    pairs_by_text = pairs.groupBy("key").agg(
        F.collect_set(F.struct("block", *_NOTICE_COLUMNS)).alias("pairs")
    )
    texts = (
        select_id_and_text(docs)
        .select(_row_key(), "text")
        .join(broadcast_if_small(pairs.select("key")), "key", "left_semi")
    )
    # Using a generator (explode) stops Spark from inlining the expression below and re-tokenizing for each pair.
    tokenized = (
        texts.dropDuplicates(["key"])
        .join(pairs_by_text, "key")
        .withColumn("words", F.explode(F.array(_words())))
    )
    pairs_with_words = F.transform(
        "pairs",
        lambda pair: pair.withField(
            "words", F.slice("words", pair["block"] * stride + 1, 2 * stride)
        ),
    )
    blocks = tokenized.select("key", F.inline(pairs_with_words))
    overlaps = F.transform(
        "words",
        lambda _, start: F.size(
            F.array_intersect(F.slice("words", start + 1, "span"), "wanted")
        ),
    )
    matched_blocks = blocks.withColumn("overlap", F.array_max(overlaps)).filter(
        "overlap >= needed"
    )
    best_scores = matched_blocks.select(
        "key",
        "block",
        "template",
        (F.col("overlap") / F.size("wanted")).alias("containment"),
    )
    return pairs.join(best_scores, ["key", "block", "template"])


def _row_key() -> Column:
    """Return a join key that is stable across scans and shared only by rows with the same id and text."""
    return F.struct("doc_id", text_key().alias("text_key")).alias("key")


def _words() -> Column:
    return F.regexp_extract_all(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
        F.lit(WORD),
        0,
    )


def _scan_texts(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: list[str], stride: int
) -> DataFrame:
    """Match phrases and split texts into blocks in a single pass. Blocks keep only words in the template vocabulary."""
    tokenized = select_id_and_text(docs).select(
        "doc_id", _row_key(), _words().alias("words")
    )
    words = F.col("words")
    vocab_words = F.col("known")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - stride, F.lit(1)), F.lit(stride)
    )
    blocks = F.transform(
        starts,
        lambda start: F.array_intersect(F.slice(words, start, 2 * stride), vocab_words),
    )
    phrase_matches = F.array(
        *(
            _places(words, tokenize_words(phrase), label)
            for phrase, label in phrases.items()
        )
    )
    return tokenized.withColumn(
        "known", F.array_intersect(words, _array_literal(vocabulary))
    ).select(
        F.monotonically_increasing_id().alias("row"),
        "key",
        "doc_id",
        F.size(words).cast("bigint").alias("n_words"),
        F.flatten(
            F.array_compact(
                phrase_matches.cast("array<array<struct<start:bigint,label:string>>>")
            )
        ).alias("places"),
        F.when(F.size(vocab_words) > 0, blocks).alias("blocks"),
    )


def _places(words: Column, phrase: list[str], label: str) -> Column:
    """Return each phrase match's start offset and label, or null without searching if any phrase word is missing."""
    has_all_words = reduce(
        Column.__and__,
        (
            F.array_contains(words, word)
            for word in sorted(phrase, key=len, reverse=True)
        ),
    )
    positions = F.sequence(F.lit(0), F.size(words) - 1)
    starts = F.filter(
        positions,
        lambda start: F.slice(words, start + 1, len(phrase)) == _array_literal(phrase),
    )
    matches = F.transform(
        starts,
        lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
    )
    return F.when(has_all_words, matches)


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the vocabulary by ascending block frequency. Collects at most one row per vocabulary word to the driver."""
    counts = dict(
        blocks.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: counts.get(word, 0))


def _array_literal(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")
