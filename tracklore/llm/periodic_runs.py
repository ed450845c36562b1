"""Detect and collapse periodic runs (tandem repeats) of words, such as repetition loops in generated text.

The dictionary of basic factors (Karp, Miller and Rosenberg, 1972) assigns an id to every factor of 1, 2, 4, ... words
by combining two ids of the previous length. When a factor's next occurrence lies within twice its length, its
occurrences form an arithmetic progression whose step is a candidate period. Adjacent factors with the same step
are merged into the full run. Each period is considered only at the first factor length that reaches it, so no run
is reported twice. A unique factor stays unique when extended and is pruned from the dictionary, so ordinary prose
needs only a few iterations. Each partition is processed locally, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.llm.arrays import (
    is_run_start,
    find_containing_range,
    range_mask,
    run_bounds,
)
from tracklore.llm.tables import select_id_and_text
from tracklore.llm.texts import Texts, build_list_array, slice_text_batches

_RESULT_SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, kept binary"

# A run of this many periods contains two occurrences of a basic factor that is at least one period long.
_MIN_EXPONENT = 3


@dataclass(frozen=True)
class RunRules:
    """Detection thresholds: a run must span at least ``min_words`` words and ``min_exponent`` periods."""

    min_words: int = 6
    min_exponent: int = 4

    def __post_init__(self):
        if self.min_exponent < _MIN_EXPONENT:
            raise ValueError(
                f"min_exponent must be at least {_MIN_EXPONENT}, not {self.min_exponent}"
            )


def collapse_periodic_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` (sorted by start and period) and collapsed ``text``.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Each run is maximal and has a ``start``,
    a ``length`` and its smallest ``period``. Runs may overlap and nest. A word is dropped if it falls within any run
    after that run's first period. The remaining words are joined with single spaces.

    A null or empty text has no words or runs and produces an empty text. Long texts are not truncated. Rows with a
    null or duplicate id are processed independently, other columns are ignored, and empty input returns an empty
    result.
    """

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Texts.of(batch["text"]).words()
            word_ids = words.spelled().dictionary_encode().indices.to_numpy()
            starts, lengths, periods = find_runs(word_ids, words.bounds, rules)
            relative_starts = (
                starts - words.bounds[find_containing_range(starts, words.bounds)]
            )
            runs = pa.StructArray.from_arrays(
                [relative_starts, lengths, periods], ["start", "length", "period"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "runs": build_list_array(
                        np.searchsorted(starts, words.bounds), runs
                    ),
                    "kept": words.keeping(
                        ~range_mask(starts + periods, starts + lengths, len(word_ids))
                    ).arrow(),
                }
            )

    collapsed = select_id_and_text(docs).mapInArrow(collapse_batches, _RESULT_SCHEMA)
    return collapsed.select(
        "doc_id", "n_words", "runs", F.rtrim(F.col("kept").cast("string")).alias("text")
    )


def remove_periodic_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Remove the words that ``collapse_periodic_runs`` drops from ``text``, preserving all rows and columns.

    Each word is removed with its leading whitespace. All other bytes are kept, which preserves line breaks and
    indentation and leaves texts without runs unchanged. Null and empty texts pass through, and long texts are not
    truncated. Duplicate rows are kept, and empty input returns an empty result.
    """

    def remove_repeats(texts: Texts) -> pa.Array:
        words = texts.words()
        word_ids = words.spelled().dictionary_encode().indices.to_numpy()
        starts, lengths, periods = find_runs(word_ids, words.bounds, rules)
        repeat_mask = range_mask(
            words.ends[starts + periods - 1],
            words.ends[starts + lengths - 1],
            len(texts.data),
        )
        return texts.keeping(~repeat_mask).arrow()

    @F.arrow_udf("string")
    def remove_repeats_udf(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts.fill_null("")})])
        cleaned = pa.chunked_array(
            [remove_repeats(Texts.of(batch["text"])) for batch in batches], pa.binary()
        )
        return pc.if_else(
            texts.is_valid(), cleaned.cast(texts.type).combine_chunks(), None
        )

    return docs.withColumn("text", remove_repeats_udf(F.col("text").cast("string")))


def find_runs(word_ids: np.ndarray, bounds: np.ndarray, rules: RunRules) -> np.ndarray:
    """Return run starts, lengths and periods, sorted by start and period. ``bounds`` splits ``word_ids`` into texts."""
    runs_by_level = [np.zeros((3, 0), np.int64)]
    for factor_length, positions, distances in _next_occurrence_distances(
        word_ids, bounds
    ):
        is_candidate = (factor_length < 2 * distances) & (distances <= factor_length)
        positions = positions[is_candidate]
        distances = distances[is_candidate]
        group_bounds = run_bounds(distances, positions - np.arange(len(positions)))
        periods = distances[group_bounds[:-1]]
        runs = np.stack(
            [
                positions[group_bounds[:-1]],
                np.diff(group_bounds) - 1 + periods + factor_length,
                periods,
            ]
        )
        runs_by_level.append(
            runs[
                :, runs[1] >= np.maximum(rules.min_words, rules.min_exponent * periods)
            ]
        )
    runs = np.concatenate(runs_by_level, axis=1)
    return runs[:, np.lexsort([runs[2], runs[0]])]


def _next_occurrence_distances(
    word_ids: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each power-of-two length, starts of factors repeated in their text, and distances to the next (or 0)."""
    num_words = len(word_ids)
    text_lengths = np.diff(bounds)
    positions = np.arange(num_words)
    text_ends = np.repeat(bounds[1:], text_lengths)
    factor_length = 1
    keys = np.repeat(bounds[:-1], text_lengths) * num_words + word_ids
    while len(positions):
        order = np.argsort(keys, kind="stable")
        occurrences = positions[order]
        is_first = is_run_start(keys[order])
        is_repeated = ~(is_first & np.append(is_first[1:], True))
        factor_ids = np.full(num_words, -1)
        distances = np.zeros(num_words, np.int64)
        factor_ids[occurrences[is_repeated]] = np.cumsum(is_first)[is_repeated] - 1
        distances[occurrences[:-1]] = np.diff(occurrences) * ~is_first[1:]
        positions = positions[factor_ids[positions] >= 0]
        yield factor_length, positions, distances[positions]

        positions = positions[positions + 2 * factor_length <= text_ends[positions]]
        positions = positions[factor_ids[positions + factor_length] >= 0]
        factor_length, keys = (
            2 * factor_length,
            factor_ids[positions] * num_words + factor_ids[positions + factor_length],
        )
