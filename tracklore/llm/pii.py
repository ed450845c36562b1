"""Detect and redact personally identifiable information (PII).

Pattern matching with validation detects email addresses, IP addresses, card numbers and international phone numbers.
A skip-chain conditional random field (CRF) adds names, other personal numbers, birthdates, addresses and secrets. Its
skip edges propagate evidence from one mention, such as "Dr. Okafor", to every other "Okafor" in the document. The
model is fitted on a bounded sample and broadcast, so each partition is tagged locally, without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.llm.arrays import find_containing_range, true_ranges
from tracklore.llm.pii_examples import (
    CUES,
    SPAN_TYPE,
    SPANS_DDL,
    generate_synthetic_examples,
)
from tracklore.llm.pii_patterns import PATTERNS, pattern_spans
from tracklore.llm.pii_tokens import find_candidates
from tracklore.llm.sharing import releasing_memory, share
from tracklore.llm.skip_chain import SkipChainModel
from tracklore.llm.tables import bounded_sample, select_id_and_text
from tracklore.llm.texts import Texts, build_list_array, slice_text_batches
from tracklore.operators.batches import expand_ranges
from tracklore.sources.scratch import materialize

# CRF label 0 is a non-PII token, and label n is TAGGED_KINDS[n - 1].
PATTERN_KINDS = tuple(PATTERNS)
TAGGED_KINDS = tuple(CUES)
KINDS = PATTERN_KINDS + TAGGED_KINDS

MAX_EXAMPLES = 2_000


def fit_tagger(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> SkipChainModel:
    """Fit the CRF on at most ``max_examples`` rows of ``text`` annotated with ``spans`` of the ``TAGGED_KINDS``."""
    annotated = materialize(
        examples.select("text", F.col("spans").cast(SPANS_DDL)).dropna()
    )
    sample = bounded_sample(annotated, "text", max_examples).toArrow()
    texts = Texts.of(sample["text"])
    spans = sample["spans"].combine_chunks()
    candidates = find_candidates(texts, pattern_spans(texts))

    text_starts = _to_code_point_offsets(texts, texts.bounds)[
        pc.list_parent_indices(spans).to_numpy()
    ]
    kinds, starts, ends = spans.flatten().flatten()
    token_offsets = _to_code_point_offsets(texts, candidates.starts)
    start_tokens, end_tokens = (
        np.searchsorted(token_offsets, text_starts + offsets.to_numpy())
        for offsets in (starts, ends)
    )
    token_idx, span_idx = expand_ranges(start_tokens, end_tokens - start_tokens)
    labels = np.zeros(len(token_offsets), np.int64)
    labels[token_idx] = (
        pc.index_in(kinds, pa.array(TAGGED_KINDS)).fill_null(-1).to_numpy()[span_idx]
        + 1
    )
    return SkipChainModel.fit(candidates.graph, labels, len(TAGGED_KINDS) + 1)


def bootstrap_tagger(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SkipChainModel:
    """Fit a tagger for an unlabelled corpus by injecting synthetic mentions into ``max_examples`` of its passages."""
    return fit_tagger(generate_synthetic_examples(docs, max_examples), max_examples)


def find_personal_data(docs: DataFrame, tagger: SkipChainModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Spans are sorted by start, then in ``KINDS`` order. Spans from different patterns may overlap; CRF spans overlap
    no others. A null text is treated as empty and has no spans, and long texts are not truncated. Rows with a null or
    duplicate id are tagged independently, other columns are ignored, and empty input returns an empty result.
    """
    model = share(docs.sparkSession, tagger)

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = Texts.of(batch["text"])
            starts, kinds, ends = _detect_spans(texts, model.value).T
            offsets = _to_code_point_offsets(
                texts,
                np.stack(
                    [
                        texts.bounds[find_containing_range(starts, texts.bounds)],
                        starts,
                        ends,
                    ]
                ),
            )
            spans = pa.StructArray.from_arrays(
                [pa.array(KINDS).take(kinds), *(offsets[1:] - offsets[0])],
                type=SPAN_TYPE,
            )
            span_lists = build_list_array(np.searchsorted(starts, texts.bounds), spans)
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": span_lists})

    return select_id_and_text(docs).mapInArrow(
        tag_batches, f"doc_id bigint, spans {SPANS_DDL}"
    )


def redact_personal_data(docs: DataFrame, tagger: SkipChainModel) -> DataFrame:
    """Replace each ``find_personal_data`` span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first one's placeholder. Null and empty texts pass through, and long texts
    are not truncated. All columns and rows are kept, including duplicates, and empty input returns an empty result.
    """
    model = share(docs.sparkSession, tagger)
    docs = docs.withColumn("text", F.col("text").cast("string"))

    @releasing_memory
    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = Texts.of(batch["text"].fill_null(""))
            redacted = (
                _replace(texts, _detect_spans(texts, model.value))
                .arrow()
                .cast(batch["text"].type)
            )
            column_idx = batch.schema.get_field_index("text")
            yield batch.set_column(
                column_idx,
                batch.field(column_idx),
                pc.if_else(batch["text"].is_valid(), redacted, None),
            )

    return docs.mapInArrow(redact_batches, docs.schema)


def _detect_spans(texts: Texts, tagger: SkipChainModel) -> np.ndarray:
    """Return sorted (start, kind, end) rows, where start and end are byte offsets and kind indexes ``KINDS``."""
    pattern_matches = pattern_spans(texts)
    candidates = find_candidates(texts, pattern_matches)
    labels = tagger.marginals(candidates.graph).argmax(axis=0)
    prev_idx, next_idx = candidates.graph.chain
    is_span_start = np.ones(len(labels), bool)
    is_span_start[next_idx[labels[prev_idx] == labels[next_idx]]] = False
    start_tokens, end_tokens = true_ranges(labels > 0, np.flatnonzero(is_span_start))
    tagged_spans = [
        candidates.starts[start_tokens],
        labels[start_tokens] + len(PATTERN_KINDS) - 1,
        candidates.ends[end_tokens - 1],
    ]
    return np.unique(
        np.concatenate([pattern_matches, np.stack(tagged_spans, axis=1)]), axis=0
    )


def _to_code_point_offsets(texts: Texts, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets into ``texts`` to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(texts.data >> 6 == 0b10), byte_offsets
    )


def _replace(texts: Texts, spans: np.ndarray) -> Texts:
    parts = []
    length_deltas = np.zeros(len(texts.bounds), np.int64)
    cursor = 0
    for (start, kind, end), text_idx in zip(
        spans.tolist(), find_containing_range(spans[:, 0], texts.bounds)
    ):
        placeholder = f"[{KINDS[kind].upper()}]".encode() if start >= cursor else b""
        parts += [texts.data[cursor:start], np.frombuffer(placeholder, np.uint8)]
        length_deltas[text_idx + 1] += len(placeholder) - (
            max(end, cursor) - max(start, cursor)
        )
        cursor = max(cursor, end)
    return Texts(
        np.concatenate([*parts, texts.data[cursor:]]),
        texts.bounds + np.cumsum(length_deltas),
    )
