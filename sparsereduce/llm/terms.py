"""Terms of many texts, split and counted by Arrow."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparsereduce.llm.texts import bytes_of, chunks

#: Bytes of text that are split at a time.
PIECE = 4 << 20


def term_counts(texts: pa.Array, gaps: str, piece: int) -> Iterator[tuple[int, pa.Table, pa.Array]]:
    """How often each text holds each term: yields a first row, counts and the terms, for some texts at a time.

    Terms are what stands between matches of ``gaps``, a pattern of ASCII characters, with A-Z lower-cased. The
    counts have the columns ``row`` (from the first row on), ``code`` (a place in the terms) and ``n``. Nulls and
    empty texts give no counts. A text longer than ``piece`` bytes is split in pieces, so that only its
    distinct terms are held.
    """
    _, bounds = bytes_of(texts)
    for first, last in chunks(bounds, piece):
        part = texts.slice(first, last - first)
        if bounds[last] - bounds[first] <= piece:
            rows, codes, terms = split(part, gaps)
            table = pa.table({"row": rows, "code": codes})
            counts = table.group_by(["row", "code"], use_threads=False).aggregate([([], "count_all")])
            yield first, counts.rename_columns(["row", "code", "n"]), terms
        else:
            yield first, *long_text(part[0].as_py().encode(), gaps, piece)


def split(texts: pa.Array, gaps: str) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The text and the code of every term, and the distinct terms."""
    found = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), gaps)
    rows, terms = pc.list_parent_indices(found), pc.list_flatten(found)
    filled = pc.not_equal(terms, "")
    terms = terms.filter(filled).dictionary_encode()
    return rows.filter(filled).cast(pa.int64()), terms.indices, terms.dictionary


def long_text(text: bytes, gaps: str, piece: int) -> tuple[pa.Table, pa.Array]:
    gap, counted, start = re.compile(gaps.encode()), [], 0
    while start < len(text):
        cut = gap.search(text, start + piece)
        end = cut.start() if cut else len(text)
        _, codes, terms = split(pa.array([text[start:end].decode()]), gaps)
        n = np.bincount(codes, minlength=len(terms)) if len(terms) else np.empty(0, np.int64)
        counted.append(pa.table({"term": terms.cast(pa.string()), "n": n}))
        start = end
    counts = pa.concat_tables(counted).group_by("term", use_threads=False).aggregate([("n", "sum")])
    places = np.arange(len(counts))
    table = pa.table({"row": np.zeros_like(places), "code": places.astype(np.int32), "n": counts.column("n_sum")})
    return table, counts.column("term").combine_chunks()
