"""Count tokens per section or field by tokenizing the whole document once.

Tokenizing sections separately gives wrong counts because tokens can cross section boundaries.
Instead, each token's character span is interval-joined with the sections, and an allocation rule
assigns tokens that overlap more than one. Section counts always sum to the document's token count.
"""

from collections.abc import Sequence
from enum import Enum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import arrays
from ordermill.llm.bpe import SLICE_BYTES, Tokenizer, broadcast_tokenizer
from ordermill.llm.frames import Columns, text_or_empty, with_computed_columns
from ordermill.llm.words import utf8_bytes

_SECTIONS_TYPE = "array<struct<start long, end long, tokens double, crossing long>>"


class AllocationRule(Enum):
    """How to allocate a token that spans multiple sections."""

    FIRST = "the section of its first character"
    LAST = "the section of its last character"
    MAJORITY = "the section with most of its characters, the earliest of equals"
    PROPORTIONAL = "every section, by its share of the characters"


def split_lines(text_col: str) -> Column:
    """Split text into lines, keeping line feeds. Null or empty text yields one empty line."""
    return F.split(text_or_empty(text_col), r"(?<=\n)(?!\z)")


def columns_to_sections(columns: Sequence[str], separator: str = "\n") -> Column:
    """Combine columns into an array of sections, appending ``separator`` to all but the last."""
    leading_sections = [
        F.concat(text_or_empty(column), F.lit(separator)) for column in columns[:-1]
    ]
    return F.array(*leading_sections, text_or_empty(columns[-1]))


def with_section_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    parts: Column,
    rule: AllocationRule = AllocationRule.MAJORITY,
) -> DataFrame:
    """Add ``n_tokens`` and ``sections`` for documents formed by concatenating ``parts``.

    There is one section per part, with its ``start`` and ``end`` in code points, the ``tokens``
    allocated to it, and the number of tokens ``crossing`` its boundaries. A null part becomes an
    empty section with no tokens, and a null array has no sections.
    """
    tokenizer_bc = broadcast_tokenizer(docs, tokenizer)

    def count_section_tokens(part_lists: pa.Array) -> Columns:
        part_lists = part_lists.cast(pa.list_(pa.string()))
        texts = pc.binary_join(part_lists, "")
        token_ids, token_offsets = tokenizer_bc.value.encode(texts)
        boundaries = arrays.lengths_to_offsets(
            pc.utf8_length(part_lists.flatten()).to_numpy()
        )
        spans = _character_spans(texts, tokenizer_bc.value.byte_lengths(token_ids))
        token_counts, crossing_counts = allocate_tokens(*spans, boundaries, rule)

        part_offsets = arrays.lengths_to_offsets(part_lists.value_lengths().to_numpy())
        doc_starts = np.repeat(boundaries[part_offsets[:-1]], np.diff(part_offsets))
        sections = pa.StructArray.from_arrays(
            [
                boundaries[:-1] - doc_starts,
                boundaries[1:] - doc_starts,
                token_counts,
                crossing_counts,
            ],
            ["start", "end", "tokens", "crossing"],
        )
        return {
            "n_tokens": np.diff(token_offsets),
            "sections": arrays.to_lists(sections, part_offsets),
        }

    parts_or_empty = F.coalesce(parts, F.array().cast("array<string>"))
    sanitized_parts = F.transform(
        parts_or_empty, lambda part: F.make_valid_utf8(F.coalesce(part, F.lit("")))
    )
    schema = f"n_tokens long, sections {_SECTIONS_TYPE}"
    return with_computed_columns(
        docs, sanitized_parts, count_section_tokens, schema, SLICE_BYTES
    )


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Join token spans to sections and return allocated and crossing token counts per section."""
    num_started = np.searchsorted(starts, boundaries)
    num_ended = np.searchsorted(ends, boundaries, side="right")
    contained_counts = np.maximum(num_ended[1:] - num_started[:-1], 0)
    num_sections = len(boundaries) - 1
    crossing_tokens = np.unique(
        arrays.concat_ranges(num_ended, num_started - num_ended)
    )

    first_section = (
        np.searchsorted(boundaries, starts[crossing_tokens], side="right") - 1
    )
    num_spanned = np.searchsorted(boundaries, ends[crossing_tokens]) - first_section
    offsets = arrays.lengths_to_offsets(num_spanned)
    token = np.repeat(crossing_tokens, num_spanned)
    section = arrays.concat_ranges(first_section, num_spanned)
    start, end = starts[token], ends[token]
    overlap = np.minimum(end, boundaries[section + 1]) - np.maximum(
        start, boundaries[section]
    )
    weights = np.zeros(len(section))
    match rule:
        case AllocationRule.FIRST:
            weights[offsets[:-1]] = 1
        case AllocationRule.LAST:
            weights[offsets[1:] - 1] = 1
        case AllocationRule.MAJORITY:
            weights[np.lexsort((-overlap, token))[offsets[:-1]]] = 1
        case AllocationRule.PROPORTIONAL:
            weights = overlap / (end - start)
    allocated_counts = np.bincount(section, weights, num_sections).astype(float)
    return contained_counts + allocated_counts, np.bincount(
        section[overlap > 0], minlength=num_sections
    )


def _character_spans(
    texts: pa.Array, token_byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start and end character offsets in the concatenated texts."""
    data, _ = utf8_bytes(texts)
    char_indices = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32) - 1
    offsets = arrays.lengths_to_offsets(token_byte_lengths)
    return char_indices[offsets[:-1]], char_indices[offsets[1:] - 1] + 1
