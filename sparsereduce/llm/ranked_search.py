"""The best documents for each of a set of queries, found by the terms that they match.

The documents are indexed once, in blocks. For a query, the documents of a block are grouped by their *presence
mask*, which has a bit for each term of the query that they hold. All documents with one mask share a highest
possible score. Masks are looked at from the highest such score on, and the search ends as soon as the next one
is below the scores already found; these are carried along from block to block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparsereduce.llm import terms as split_terms
from sparsereduce.llm.tables import stored
from sparsereduce.llm.texts import NO_ID, ids_of
from sparsereduce.session import ship_package

#: What separates terms: every ASCII character that is neither a letter nor a digit.
NO_TERM = r"[\x00-/:-@\[-`{-\x7f]+"
#: Query terms that are sent to the tasks at a time; more queries take another pass over the index.
QUERY_TERMS = 1 << 20

INDEX_ROWS = pa.schema([
    ("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("terms", pa.list_(pa.string())),
    ("n_docs", pa.list_(pa.int32())), ("holders", pa.binary()), ("times", pa.binary()), ("filled", pa.int64()), ("length", pa.int64()),
])


def index_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """An inverted index in blocks of some megabytes of text.

    A block lists its documents with their numbers of terms, and its distinct terms with the number of documents
    that hold each; ``holders`` and ``times`` have the places of those documents and the occurrences, term after term.
    """
    ship_package(docs.sparkSession)
    piece = split_terms.PIECE

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = ids_of(pa.chunked_array([batch.column(0)]))
            for first, counts, terms in split_terms.term_counts(batch.column(1), NO_TERM, piece):
                row, code, n = (counts.column(c).to_numpy() for c in ("row", "code", "n"))
                met, row = np.unique(row, return_inverse=True)
                order = np.lexsort((row, code))
                lengths = np.bincount(row, n, len(met)).astype(np.int64)
                lists = ids[first + met], lengths, terms, np.bincount(code, minlength=len(terms))
                single = row[order].astype(np.uint32).tobytes(), n[order].astype(np.uint32).tobytes(), len(met), int(lengths.sum())
                columns = [pa.ListArray.from_arrays([0, len(a)], pa.array(a).cast(f.type.value_type)) for a, f in zip(lists, INDEX_ROWS)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array([v]) for v in single], schema=INDEX_ROWS)

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(index, from_arrow_schema(INDEX_ROWS))


def query_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item, text, term, repeats`` for the distinct rows of a table of queries."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.split(F.translate(F.col(text), upper, upper.lower()), NO_TERM)
    return (
        items.select(F.col(key).alias("item"), F.col(text).alias("text")).distinct()
        .select("item", F.xxhash64("text").alias("text"), F.explode(words).alias("term")).where("term != ''")
        .groupBy("item", "text", "term").agg(F.count("*").alias("repeats"))
    )


class Block:
    """One block of the index, restricted to the terms of the queries."""

    def __init__(self, row: dict, terms: pa.Array, n_docs: int, n_terms: int):
        self.docs = np.asarray(row["docs"].values)
        # exact whatever the sizes, as Python's integers have no limit
        norm = np.array([25 + 75 * n * n_docs // n_terms for n in row["lengths"].values.to_pylist()], np.int64)
        ends = np.r_[0, np.cumsum(np.asarray(row["n_docs"].values))]
        place = pc.index_in(terms, value_set=row["terms"].values).fill_null(-1).to_numpy()
        self.holders, self.parts, self.highest = {}, {}, np.zeros(len(terms), np.int64)
        holders, times = (np.frombuffer(row[c].as_buffer(), np.uint32) for c in ("holders", "times"))
        for term in np.flatnonzero(place >= 0).tolist():
            at = slice(ends[place[term]], ends[place[term] + 1])
            held, n = holders[at].astype(np.int64), times[at].astype(np.int64)
            self.holders[term], self.parts[term] = held, 1_000_000_000 * n // (1000 * n + 8 * norm[held])
            self.highest[term] = self.parts[term].max()

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct presence masks as rows of bits, and the documents in the order of their masks, with where each mask ends."""
        masks = np.zeros((len(self.docs), (len(terms) + 63) // 64), np.uint64)
        for bit, term in enumerate(terms.tolist()):
            masks[self.holders[term], bit // 64] |= np.uint64(1 << bit % 64)
        order = np.lexsort(masks.T)
        in_order = masks[order]
        ends = np.r_[np.flatnonzero((in_order[1:] != in_order[:-1]).any(axis=1)) + 1, len(order)]
        distinct = np.ascontiguousarray(in_order[ends - 1]).astype("<u8").view(np.uint8)
        return np.unpackbits(distinct, axis=1, bitorder="little")[:, : len(terms)], order, ends

    def best(self, terms: np.ndarray, weights: np.ndarray, found: np.ndarray, top: int) -> np.ndarray:
        """The ``top`` (score, document) pairs of this block and of those found before."""
        here = np.array([t in self.holders for t in terms.tolist()], bool)
        terms, weights = terms[here], weights[here]
        if not len(terms) or not len(self.docs):
            return found
        bits, order, ends = self.masks(terms)
        highest = bits.astype(np.int64) @ (weights * self.highest[terms])
        starts, ranked, done, step = np.r_[0, ends[:-1]], np.argsort(-highest, kind="stable"), 0, top
        while done < len(ranked):
            least = found[-1, 0] if len(found) == top else 1
            group = ranked[done : done + step]
            group = group[highest[group] >= least]  # an equal score may still win by its document's id
            if not len(group):
                break
            docs = np.sort(np.concatenate([order[starts[g] : ends[g]] for g in group.tolist()]))
            scores = np.zeros(len(docs), np.int64)
            for term, weight in zip(terms.tolist(), weights.tolist()):
                at = np.searchsorted(self.holders[term], docs)
                at[at == len(self.holders[term])] = 0
                scores += np.where(self.holders[term][at] == docs, self.parts[term][at] * weight, 0)
            pairs = np.column_stack([scores, self.docs[docs]])[scores > 0]
            pairs = np.concatenate([found, pairs])
            found = pairs[np.lexsort((pairs[:, 1], -pairs[:, 0]))[:top]]
            done, step = done + step, step * 2
        return found


def search(
    docs: DataFrame, items: DataFrame, top: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``top`` documents for each item, as ``item_key, rank, key, score``; equal scores rank by ``key``.

    Terms are runs of letters, digits and non-ASCII characters with A-Z lower-cased. The score is that of BM25 in whole
    numbers: a term's weight falls with the documents that hold it, and its occurrences count less in a long document.

    Documents without terms are never found, and items without terms find nothing. Each distinct row of ``items`` is
    searched for on its own, repeated rows once. Repeated rows of ``docs`` are ranked one by one; a null key ranks as
    the largest. Without documents or items the result is empty. Other columns play no part.
    """
    spark = docs.sparkSession
    index = stored(index_documents(docs, key, text), "term-index", large_rows=True)
    n_docs, n_terms = index.agg(F.sum("filled"), F.sum("length")).first()
    wanted = stored(query_terms(items, item_key, item_text), "query-terms")
    held = index.select(F.explode(F.arrays_zip("terms", "n_docs")).alias("t")).select("t.terms", F.col("t.n_docs").cast("long").alias("n"))
    held = held.join(wanted.select(F.col("term").alias("terms")).distinct(), "terms").groupBy("terms").agg(F.sum("n").alias("df"))
    rarity = F.log((2 * F.lit(n_docs).cast("double") + 2) / (2 * F.col("df") + 1))
    weighted = stored(
        wanted.join(held, F.col("term") == F.col("terms")).select(
            F.xxhash64("item", "text").alias("query"), "item", "term", (F.floor(1000 * rarity) * F.col("repeats")).alias("weight")),
        "weighted-terms",
    )
    passes = weighted.count() // QUERY_TERMS + 1
    found = None
    for i in range(passes):
        part = weighted.where(F.pmod("query", F.lit(passes)) == i).select("query", "term", "weight").toArrow()
        best = index.mapInArrow(searcher(part, n_docs or 0, n_terms or 1, top), "query long, doc long, score long")
        found = best if found is None else found.union(best)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(weighted.select("query", "item").distinct(), "query").select(
        F.col("item").alias(item_key), "rank", F.when(F.col("doc") != int(NO_ID), F.col("doc")).alias(key), "score")


def searcher(queries: pa.Table, n_docs: int, n_terms: int, top: int):
    """A function that searches the blocks of a task, and gives the task's best documents for each query."""
    terms = queries.column("term").combine_chunks().dictionary_encode() if len(queries) else pa.array([], pa.string()).dictionary_encode()
    code, name, weight = terms.indices.to_numpy(), queries.column("query").to_numpy(), queries.column("weight").to_numpy()
    order = np.argsort(name, kind="stable")
    name, code, weight = name[order], code[order], weight[order]
    names, starts = np.unique(name, return_index=True)
    parts, terms = list(zip(names.tolist(), np.split(code, starts[1:]), np.split(weight, starts[1:]))), terms.dictionary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {query: np.empty((0, 2), np.int64) for query, _, _ in parts}
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block({c: batch.column(c)[i] for c in batch.schema.names}, terms, n_docs, n_terms)
                for query, codes, weights in parts:
                    found[query] = block.best(codes, weights, found[query], top)
        for query, pairs in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pairs), query)), pa.array(pairs[:, 1]), pa.array(pairs[:, 0])], ["query", "doc", "score"])

    return run
