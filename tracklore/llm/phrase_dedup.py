"""Deduplicate repeated passages with sharded Aho-Corasick automata.

Each shard identifies its repeated passages, compiles them into an automaton, and streams its text through it.
Passages are partitioned by anchor (see ``repeats``) and co-located with every document segment that could contain
them. All documents are therefore searched for all passages without broadcasting any automaton.
"""

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.llm.arrays import find_containing_range, range_mask, true_ranges
from tracklore.llm.repeats import RepeatSearch, ShardingConfig
from tracklore.llm.texts import Texts, Words, window_start_mask
from tracklore.operators.batches import expand_ranges

# Longer passages are split into overlapping patterns of this many windows to limit the automaton's depth.
_WINDOWS_PER_PATTERN = 64


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by ``doc_id`` and then by start
    position, and windows are matched against the original input. Returns each document's ``doc_id``, ``n_words``,
    ``removed`` (maximal word ranges, end exclusive) and ``text`` (the remaining words joined with single spaces).

    A null text has no words, and long texts are not truncated. Rows with a null id cannot be ordered and are
    dropped. Rows that share an id are treated as one document with the greatest of their texts. Other columns are
    ignored, and empty input returns an empty result.
    """
    search = RepeatSearch(
        min_words, max(1, min_words // 3), Texts.words, later_occurrences, sharding
    )
    text = F.rtrim(F.col("kept").cast("string")).alias("text")
    return search.remove_from(docs).select(
        "doc_id", F.col("length").alias("n_words"), "removed", text
    )


def later_occurrences(words: Words, length: int) -> np.ndarray:
    """Return a mask of the words that start a previously seen window. Each word must be followed by one space."""
    starts, ends = recurring_passages(words, length)
    if not len(starts):
        return np.zeros(len(words.starts), bool)
    # Latin-1 maps each byte to one character. The spaces around a pattern restrict it to whole-word matches.
    text = " " + words.texts.data.tobytes().decode("latin-1")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start_byte, end_byte) in enumerate(
        zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    ):
        automaton.add_word(text[start_byte : end_byte + 2], passage_id)
    automaton.make_automaton()

    match_end_bytes, passage_ids = np.fromiter(
        automaton.iter(text), np.dtype((np.int64, 2))
    ).T
    match_ends = np.searchsorted(words.ends, match_end_bytes - 1) + 1
    match_starts = match_ends - (ends - starts)[passage_ids]
    matches = np.flatnonzero(
        match_ends
        <= words.bounds[find_containing_range(match_starts, words.bounds) + 1]
    )
    duplicates = np.delete(
        matches, np.unique(passage_ids[matches], return_index=True)[1]
    )
    return range_mask(
        match_starts[duplicates], match_ends[duplicates] - length + 1, len(words.starts)
    )


def recurring_passages(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word ranges of passages that together contain every repeated window of ``length`` words exactly once.

    Consecutive windows are merged into one passage as long as they always occur together, so every occurrence of a
    window is part of an occurrence of its whole passage.
    """
    positions = np.flatnonzero(window_start_mask(words.bounds, length))
    hashes = words.gram_hashes(length)[positions]
    _, first_idx, window_ids, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    id_by_position = np.full(len(words.starts) + 1, -1)
    id_by_position[positions] = window_ids
    successor_ids = id_by_position[positions[first_idx] + 1]
    pair_counts = np.bincount(
        window_ids[id_by_position[positions + 1] == successor_ids[window_ids]],
        minlength=len(counts),
    )
    can_extend = (
        (successor_ids >= 0)
        & (pair_counts == counts)
        & (counts[successor_ids] == counts)
    )

    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[positions[first_idx[counts > 1]]] = True
    starts, ends = true_ranges(is_repeated, positions[first_idx[~can_extend]] + 1)
    part_idx, passage_idx = expand_ranges(
        np.zeros_like(starts), -((starts - ends) // _WINDOWS_PER_PATTERN)
    )
    starts = starts[passage_idx] + part_idx * _WINDOWS_PER_PATTERN
    return (
        starts,
        np.minimum(starts + _WINDOWS_PER_PATTERN, ends[passage_idx]) + length - 1,
    )
