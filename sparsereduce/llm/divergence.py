"""How far the sources of a language differ in the words they use.

Every task splits its texts with Arrow and hands on counts per source and term, so that Spark only shuffles
vocabularies. The merged counts are dealt out by term into columnar shards; in a shard the sources' shares form
a matrix, from which the shares of every two sources are subtracted at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparsereduce.llm import terms as split_terms
from sparsereduce.llm.tables import stored
from sparsereduce.session import ship_package

#: What separates terms: every ASCII character that is no letter.
NO_LETTER = r"[\x00-@\[-`{-\x7f]+"
#: Shares are whole numbers, in billionths.
UNIT_STEPS = (1000, 1000, 1000)
#: Every kept term counts as if it had been seen so many times more.
PRIOR = 5
#: Cells of a shard's matrix of sources and terms.
CELLS = 1 << 17


def share(count: np.ndarray, total, terms) -> np.ndarray:
    """1 + floor(10**9 * (count + 5) / (total + 5 * terms)), exact for totals up to 9 * 10**15."""
    rest, whole = count + PRIOR, np.asarray(total + PRIOR * terms)
    result = np.zeros(np.broadcast_shapes(rest.shape, whole.shape), np.int64)
    for step in UNIT_STEPS:
        rest = rest * step
        result = result * step + rest // whole
        rest = rest % whole
    return result + 1


def source_term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, term, n, n_docs``: occurrences, and documents that hold the term.

    A row with an empty term stands for each language and source that occur. Nulls count as ''.
    """
    ship_package(docs.sparkSession)
    piece = split_terms.PIECE

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = (pc.fill_null(batch.column(i), "").dictionary_encode() for i in (1, 2))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()

            def rows(groups: np.ndarray, terms: pa.Array, n, n_docs) -> pa.RecordBatch:
                names = (d.take(pa.array(g)) for d, g in zip(
                    (langs.dictionary, sources.dictionary), np.divmod(groups, max(len(sources.dictionary), 1))))
                return pa.RecordBatch.from_arrays([*names, terms, n, n_docs], ["lang", "source", "term", "n", "n_docs"])

            met = np.unique(group)
            none = pa.array(np.zeros(len(met), np.int64))
            yield rows(met, pa.array([""] * len(met), pa.string()), none, none)
            for first, counts, terms in split_terms.term_counts(batch.column(0), NO_LETTER, piece):
                of = group[first + counts.column("row").to_numpy()]
                table = pa.table({"group": of, "code": counts.column("code"), "n": counts.column("n")})
                table = table.group_by(["group", "code"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
                for part in table.combine_chunks().to_batches():
                    yield rows(part["group"].to_numpy(), terms.take(part["code"]), part["n_sum"], part["n_count"])

    columns = docs.select(*(F.col(c).cast("string").alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))))
    counts = columns.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def compare(shard: pa.Table) -> pa.Table:
    """Differences within one shard: of every two sources, summed over terms, and of every source and its language.

    Rows without a term name the sources, with their totals; the others hold counts.
    """
    heads = shard.filter(pc.is_null(shard.column("term")))
    cells = shard.filter(pc.is_valid(shard.column("term")))
    lang, sources = heads.column("lang")[0], heads.column("source").combine_chunks()
    totals, terms = heads.column("n").to_numpy(), heads.column("n_terms")[0].as_py()
    of = pc.index_in(cells.column("source"), value_set=sources).to_numpy()
    coded = cells.column("term").combine_chunks().dictionary_encode()
    code = coded.indices.to_numpy()
    counts = np.zeros((len(sources), len(coded.dictionary)), np.int64)
    counts[of, code] = cells.column("n").to_numpy()
    shares = share(counts, totals[:, None], terms)
    in_lang = np.zeros(len(coded.dictionary), np.int64)
    in_lang[code] = cells.column("n_lang").to_numpy()
    above = shares - share(in_lang, heads.column("n_lang")[0].as_py(), terms)
    found = []

    def add(source, part: str, item: pa.Array, value: np.ndarray) -> None:
        n = len(item)
        found.append(pa.table([pa.repeat(lang, n), pa.repeat(source, n), pa.repeat(part, n), item, pa.array(value)],
                              ["lang", "source", "part", "item", "value"]))

    for i, source in enumerate(sources):
        apart = np.abs(shares - shares[i]).sum(axis=1)
        others = np.arange(len(sources)) != i
        add(source, "pair", sources.filter(pa.array(others)), apart[others])
        more = (counts[i] > 0) & (above[i] > 0)
        add(source, "term", coded.dictionary.filter(pa.array(more)), above[i][more])
    return pa.concat_tables(found)


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, **columns: str) -> DataFrame:
    """Rank, for each source of a language, the other sources by distance and the terms it uses more than its language.

    Terms are runs of letters and non-ASCII characters with A-Z lower-cased. Only terms in at least ``least_docs``
    documents of the language count. Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every
    other source, with the summed differences of the terms' shares in billionths; part ``term`` the
    ``top_terms`` terms that stand out most. Equal values rank by item.

    A null text, language or source counts as ''. Repeated rows count as often as they occur. A source without
    terms takes part like any other; a language without kept terms has distances of 0. An empty table gives an
    empty result. ``columns`` name the columns ``text``, ``lang`` and ``source``.
    """
    counts = stored(source_term_counts(docs, **columns), "source-terms")
    kept = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs"))
    kept = kept.where(F.col("n_docs") >= least_docs).drop("n_docs")
    cells = stored(counts.where("term != ''").drop("n_docs").join(kept, ["lang", "term"]), "kept-source-terms")
    langs = cells.groupBy("lang", "term").agg(F.first("n_lang").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("n_lang"), F.count("*").alias("n_terms"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0, ["n", "n_lang", "n_terms"]), "source-totals")
    largest = groups.groupBy("lang").agg((F.count("*") * F.max("n_terms")).alias("cells")).agg(F.max("cells")).first()[0]
    shards = (largest or 0) // CELLS + 1
    named = ["lang", "shard", "source", "term", "n", "n_lang", "n_terms"]
    heads = groups.withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "term": F.lit(None).cast("string")})
    cells = cells.withColumns({"shard": F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int"), "n_terms": F.lit(None).cast("long")})
    differences = stored(
        heads.select(named).unionByName(cells.select(named)).groupBy("lang", "shard")
        .applyInArrow(compare, "lang string, source string, part string, item string, value long"), "source-differences",
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = differences.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = differences.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(terms)
