"""Tokens per section of a document, from one encoding of the whole text.

Encoding sections one by one changes the tokens at their edges. Here a document is encoded
once; the byte spans of its tokens are joined with those of its sections, and a token that
crosses a boundary goes to the section that holds most of its bytes, the earlier one on a tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakeloom.llm.storage import pieces, utf8
from lakeloom.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Number of tokens of each section.

    Both arguments are ascending end positions of spans that cover the text without gaps, and
    sections are not empty.
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    # An interval join on sorted ends: the sections of a token's first and last byte.
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    owner = first.copy()
    for k in np.flatnonzero(first != last):
        cuts = np.concatenate([[starts[k]], section_ends[first[k]:last[k]], [token_ends[k]]])
        owner[k] += int(np.diff(cuts).argmax())
    return np.bincount(owner, minlength=len(section_ends))


def count_section_tokens(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``docs`` without its text but with ``n_tokens`` and ``sections`` (both replaced if present).

    Sections are the lines of the text, each with its line break. ``sections`` lists (start_byte,
    end_byte, n_tokens) for every line, and the counts of a document add up to ``n_tokens``. Null
    and empty texts have no tokens and no sections.
    """
    ship_package(docs.sparkSession)
    kept = docs.select(*[c for c in docs.columns if c not in ("n_tokens", "sections", text)], text)
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = vocabulary.value
        coder = tiktoken.Encoding("sections", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        lengths = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        lengths[list(ranks.values())] = [len(word) for word in ranks]
        for batch in batches:
            data, offsets = utf8(batch.column(len(batch.schema.names) - 1))
            for a, b in pieces(offsets):
                totals, starts, ends, counts, bounds = [], [], [], [], [0]
                for i in range(a, b):
                    own = data[offsets[i]:offsets[i + 1]]
                    ids = np.array(coder.encode_ordinary(own.tobytes().decode()), np.int64)
                    totals.append(len(ids))
                    if len(ids):
                        lines = np.flatnonzero(own == 10) + 1
                        if not len(lines) or lines[-1] < len(own):
                            lines = np.append(lines, len(own))
                        starts += [0, *lines[:-1].tolist()]
                        ends += lines.tolist()
                        counts += attribute(np.cumsum(lengths[ids]), lines).tolist()
                    bounds.append(len(ends))
                items = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (starts, ends, counts)], ["start_byte", "end_byte", "n_tokens"])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(a, b - a).columns[:-1], pa.array(totals, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)],
                    [*batch.schema.names[:-1], "n_tokens", "sections"])

    section = T.StructType([T.StructField(c, T.LongType()) for c in ("start_byte", "end_byte", "n_tokens")])
    return kept.mapInArrow(run, T.StructType([*kept.drop(text).schema.fields,T.StructField("n_tokens", T.LongType()),
                                              T.StructField("sections", T.ArrayType(section))]))
