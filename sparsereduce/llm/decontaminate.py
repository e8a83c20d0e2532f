"""Test items inside training documents, found by MinHash sketches and confirmed shingle by shingle.

A short item inside a long document makes the two sets of shingles very unlike, so the usual comparison
of MinHash signatures would miss it. What counts is containment: the share of the item's shingles that
the document has. Items are partitioned by size, and the sketch of an item is the set of its smallest
shingle hashes. A document that contains a share ``t`` of an item with n shingles lacks at most
(1 - t) * n of them; so with one more hash than that in the sketch, at least one must occur in the
document. No leak is missed, whatever the length of the document, and few others are looked at.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparsereduce.llm.tables import stored

GAPS = r"[^\p{L}\p{N}]+"


def computed(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row, however often later expressions refer to it."""
    return frame.select("*", F.explode(F.array(value)).alias(name))


def with_words(frame: DataFrame, text: str) -> DataFrame:
    """Replace a text by its lower-cased words, as ``words``. Punctuation doesn't count."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), GAPS), lambda w: w != "")
    return computed(frame, "words", found).drop(text)


def shingles(words: str, length: int) -> Column:
    """The runs of ``length`` entries of an array, none if it is shorter: the array zipped with itself, shifted."""
    count = F.greatest(F.size(words) - (length - 1), F.lit(0))
    return F.arrays_zip(*(F.slice(words, i + 1, count).alias(f"w{i}") for i in range(length)))


def shingle_hashes(frame: DataFrame, length: int) -> DataFrame:
    """A row with ``hash`` for each shingle of ``words``, which gives way to it. Each word is hashed once."""
    hashed = computed(frame, "word_hashes", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    rows = hashed.select("*", F.explode(shingles("word_hashes", length)).alias("s")).drop("word_hashes")
    return rows.withColumn("hash", F.xxhash64(*(f"s.w{i}" for i in range(length)))).drop("s")


def leaks(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``threshold`` of the shingles.

    Returns ``key``, ``item_key`` and containment, one row per pair. Items are partitioned by the power of
    two above their number of shingles, which sets the length of their sketches. Only documents that hold a hash of a
    sketch are compared shingle by shingle, with all items at once. Spark broadcasts sketches and shingles of the items
    while they are small and joins by shuffle otherwise.

    An item with fewer than ``words`` words is one shingle of its own length. Rows that share a key are compared one by
    one, and the largest containment counts. Texts without words and rows with a null key never match. Without
    documents or items the result is empty.
    """
    named = items.where(F.col(item_key).isNotNull()).select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).distinct()
    named = with_words(named.withColumn("item_copy", F.xxhash64("text")), "text").where(F.size("words") > 0)
    named = stored(named.withColumn("length", F.least(F.size("words"), F.lit(words))), "test-items")
    lengths = [r.length for r in named.select("length").distinct().collect()] or [words]  # 1 to ``words``
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    texts = with_words(texts.withColumn("doc_copy", F.xxhash64("text")), "text")

    def of_each_length(made) -> DataFrame:
        return reduce(DataFrame.union, map(made, lengths))

    def parts(frame: DataFrame, length: int) -> DataFrame:
        runs = F.transform(shingles("words", length), lambda s: F.concat_ws(" ", *(s[f"w{i}"] for i in range(length))))
        return frame.select("*", F.explode(F.array_distinct(runs)).alias("part")).drop("words", "length")

    wanted = stored(of_each_length(lambda n: parts(named.where(F.col("length") == n), n)), "test-item-shingles")
    hashes = of_each_length(lambda n: shingle_hashes(named.where(F.col("length") == n), n))
    hashes = hashes.groupBy("item", "item_copy", "length").agg(F.array_sort(F.collect_set("hash")).alias("all"))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("all").cast("double"))))
    sketch = F.slice("all", F.lit(1), F.floor(F.round((1 - threshold) * largest, 9)).cast("int") + 1)
    sketches = stored(hashes.select("length", F.explode(sketch).alias("hash")).distinct(), "test-item-sketches")
    suspects = stored(of_each_length(
        lambda n: shingle_hashes(texts, n).join(sketches.where(F.col("length") == n), "hash").select("doc", "doc_copy")
    ).distinct(), "leak-suspects")
    held = texts.join(suspects, ["doc", "doc_copy"], "left_semi").distinct()
    sizes = wanted.groupBy("item", "item_copy").agg(F.count("*").alias("size"))
    shared = of_each_length(lambda n: parts(held, n)).join(wanted, "part").groupBy("doc", "doc_copy", "item", "item_copy").agg(
        F.count("*").alias("shared")
    )
    found = shared.join(sizes, ["item", "item_copy"]).withColumn("containment", F.col("shared") / F.col("size"))
    return found.where(F.col("containment") >= threshold).groupBy(F.col("doc").alias(key), F.col("item").alias(item_key)).agg(
        F.max("containment").alias("containment")
    )


def remove_leaked(docs: DataFrame, items: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The documents without those that hold a test item; settings are those of :func:`leaks`."""
    return docs.join(leaks(docs, items, key, **settings).select(key).distinct(), key, "left_anti").select(docs.columns)
