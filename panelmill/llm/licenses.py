"""Detect license texts and license notices in documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelmill.llm.arrays import ranges_to_mask, lengths_to_offsets, run_start_mask
from panelmill.llm.batches import (
    lists_by_row,
    map_text,
    broadcast_with_code,
    struct_array,
)
from panelmill.llm.license_texts import COMMON_LICENSES, LicenseTemplate
from panelmill.llm.tables import with_struct_fields
from panelmill.llm.templates import TemplateAutomaton
from panelmill.llm.words import Words

_RESULT_SCHEMA = (
    "n_words long, licenses array<struct<label: string, kind: string, start: long, end: long>>, "
    "license_share double"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``licenses`` and ``license_share`` for each full text, without a shuffle.

    ``licenses`` has one entry per template and start position where the template's required text
    matches exactly. Each holds the ``label``, the ``kind`` and the longest matching word range
    (zero-based). ``license_share`` is the fraction of the text's words covered by those ranges.

    A null or empty text has no words, no licenses and a share of 0. Rows are scanned independently,
    so duplicate rows are preserved and other columns may be null. Existing columns with the output
    names are overwritten.
    """
    automaton = TemplateAutomaton([template.markup for template in templates])
    broadcast_automaton = broadcast_with_code(docs.sparkSession, automaton)
    labels = pa.array([template.label for template in templates], pa.string())
    kinds = pa.array([template.kind for template in templates], pa.string())

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = Words.alphanumeric(texts)
        start, end, template_idx = _keep_longest_matches(
            broadcast_automaton.value.find(words)
        ).T
        row_idx = np.searchsorted(words.bounds, start, "right") - 1
        licenses = struct_array(
            label=labels.take(template_idx),
            kind=kinds.take(template_idx),
            start=start - words.bounds[row_idx],
            end=end - words.bounds[row_idx],
        )
        n_covered = np.diff(
            lengths_to_offsets(ranges_to_mask(len(words), start, end))[words.bounds]
        )
        return struct_array(
            n_words=words.counts(),
            licenses=lists_by_row(row_idx, len(texts), licenses),
            license_share=n_covered / np.maximum(words.counts(), 1),
        )

    scan_result = map_text(text_col, scan_batch, _RESULT_SCHEMA)
    return with_struct_fields(
        docs, scan_result, ["n_words", "licenses", "license_share"]
    )


def _keep_longest_matches(matches: np.ndarray) -> np.ndarray:
    """Return the longest match per template and start position, sorted by start position."""
    start, end, template_idx = matches.T
    order = np.lexsort((-end, template_idx, start))
    return matches[order[run_start_mask(start[order], template_idx[order])]]
