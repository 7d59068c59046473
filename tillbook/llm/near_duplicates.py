"""Similarity join of documents on word shingles, with a MinHash LSH forest.

1. Documents with the same words in the same order are one text from here on.
2. Each text gets one label in each tree: a string of one-byte MinHash values. A
   tree sorts its labels, so a node of its trie is all labels with one prefix.
   Texts meet where they are under one node. At first that takes whole labels.
3. Texts that meet, directly or through others, form clusters. Within a cluster
   every pair that met is verified with its exact Jaccard similarity. Large
   clusters are cut into blocks, and each pair of blocks is a task of its own.
4. The least similar pair found so far tells how likely such pairs meet. If that
   is below the wanted ``recall``, prefixes are shortened until it isn't, and the
   pairs that meet only now are verified. This goes on until no pair asks for more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import WORDS_BYTES, map_batches, text_parts, whole_groups
from tillbook.llm.components import connected_components
from tillbook.llm.hashing import mixed, powers, shingles, words
from tillbook.llm.storage import stored

SHINGLE, THRESHOLD, RECALL = 5, 0.8, 0.998
#: The trees, and the values in a label.
TREES, LABEL_BYTES = 20, 8
#: Shingles in one block of a cluster; a longer text is a block of its own.
BLOCK_SHINGLES = 1_000_000


def prefix_length(threshold: float, recall: float, trees: int = TREES, longest: int = LABEL_BYTES) -> int:
    """The longest prefix at which pairs of similarity ``threshold`` meet in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def labels(runs: np.ndarray, bounds: np.ndarray, length: int = LABEL_BYTES) -> np.ndarray:
    """A label of ``length`` MinHash bytes in each tree, for texts that all have shingles."""
    low = runs.astype(np.uint32)
    factors = np.random.default_rng(5).integers(0, 1 << 32, (2, TREES, length), dtype=np.uint32) | np.uint32(1)
    out = np.zeros((len(bounds) - 1, TREES), np.int64)
    for tree in range(TREES):
        for k in range(length):
            least = np.minimum.reduceat(low * factors[0, tree, k] + factors[1, tree, k], bounds[:-1])
            out[:, tree] = out[:, tree] << 8 | (mixed(least.astype(np.uint64)) & np.uint64(255)).astype(np.int64)
    return out


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id``, two hashes of all words, ``n_shingles`` and ``labels`` of documents with a word."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_parts(batch.column(1), WORDS_BYTES):
                found, bounds = words(data, offsets)
                runs, ends = shingles(found, bounds, SHINGLE)
                has = np.flatnonzero(np.diff(bounds))
                if not len(has):
                    continue
                first, keys = bounds[has], []
                for base in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95):
                    up, down = powers(len(found), base)
                    keys.append(pa.array(mixed(np.add.reduceat(found * up, first) * down[first]).view(np.int64)))
                table = labels(runs, np.append(ends[has], len(runs)))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, table.size + 1, TREES), pa.int32()), pa.array(table.ravel()))
                ids = batch.column(0)[rows].take(pa.array(has))
                yield pa.RecordBatch.from_arrays([ids, *keys, pa.array(np.diff(ends)[has]), lists], ["doc_id", "key_a", "key_b", "n_shingles", "labels"])

    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return map_batches(rows, sign, "doc_id long, key_a long, key_b long, n_shingles long, labels array<long>")


def meetings(texts: DataFrame, length: int) -> DataFrame:
    """Links from each text to the first one under the same node at depth ``length``, for every tree."""
    nodes = texts.select("node", F.posexplode("labels").alias("tree", "label")).withColumn("label", F.shiftright("label", 8 * (LABEL_BYTES - length)))
    shared = nodes.groupBy("tree", "label").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    return nodes.join(shared, ["tree", "label"]).select("node", "first").where("node <> first")


def meet(labels: np.ndarray, own: np.ndarray, length: int) -> np.ndarray:
    """Which rows of labels have a prefix of ``length`` in common with ``own`` in any tree; none if it is longer than a label."""
    return (labels >> 8 * (LABEL_BYTES - length) == own >> 8 * (LABEL_BYTES - length)).any(1) if length <= LABEL_BYTES else np.zeros(len(labels), bool)


def verified(table: pa.Table, threshold: float, length: int, known: int) -> pa.Table:
    """Exact links within whole clusters or pairs of blocks, of texts that meet at ``length`` but not yet at ``known``.

    Returns for each text with a link: how many documents and how many texts it is
    linked to here, the smallest text that it is joined to here, through others
    if need be, and the least similarity of its links.
    """
    found = [(words(data, offsets)) for _, data, offsets in text_parts(table["text"], WORDS_BYTES)]
    sets = []
    for hashes, bounds in found:
        runs, ends = shingles(hashes, bounds, SHINGLE)
        sets += [np.unique(runs[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    cluster, low, high, own, node, copies = (table[c].to_numpy() for c in ("cluster", "low", "high", "own", "node", "copies"))
    label = np.asarray(table["labels"].combine_chunks().flatten()).reshape(-1, TREES)
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(cluster) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0))))
    documents, texts = np.zeros(len(node), np.int64), np.zeros(len(node), np.int64)
    root, least = np.arange(len(node)), np.ones(len(node))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in zip(starts, np.append(starts[1:], len(node)), strict=True):
        if b - a < 2:
            continue
        values, place = np.unique(np.concatenate(sets[a:b]), return_inverse=True)
        size = np.array([len(s) for s in sets[a:b]])
        ends = np.concatenate(([0], np.cumsum(size)))
        marked = np.zeros(len(values), bool)
        across = low[a] != high[a]
        for i in range(b - a - 1):
            later = meet(label[a + i + 1 : b], label[a + i], length) & (node[a + i + 1 : b] != node[a + i])
            if later.any():
                later &= ~meet(label[a + i + 1 : b], label[a + i], known)
            if across:
                later &= own[a + i + 1 : b] != own[a + i]
            later = np.flatnonzero(later) + i + 1
            # Sets of too different sizes can't be similar enough.
            later = later[np.minimum(size[later], size[i]) >= threshold * np.maximum(size[later], size[i])]
            if not len(later):
                continue
            marked[place[ends[i] : ends[i + 1]]] = True
            if len(later) == 1:
                common = np.array([np.count_nonzero(marked[place[ends[later[0]] : ends[later[0] + 1]]])])
            else:
                stops = np.cumsum(size[later])
                at = np.arange(stops[-1]) + np.repeat(ends[later] - stops + size[later], size[later])
                common = np.add.reduceat(marked[place[at]], stops - size[later], dtype=np.int64)
            marked[place[ends[i] : ends[i + 1]]] = False
            alike = common / (size[later] + size[i] - common)
            near = alike >= threshold - 1e-12
            linked = later[near] + a
            if len(linked):
                least[a + i] = min(least[a + i], alike[near].min())
                documents[a + i] += copies[linked].sum()
                documents[linked] += copies[a + i]
                texts[a + i] += len(linked)
                texts[linked] += 1
                for j in linked.tolist():
                    x, y = top(a + i), top(j)
                    if x != y:
                        x, y = (x, y) if node[x] < node[y] else (y, x)
                        root[y] = x
    rows = np.flatnonzero(texts)
    joined = np.array([node[top(i)] for i in rows], np.int64)
    return pa.table([node[rows], documents[rows], texts[rows], joined, least[rows]], ["node", "n_links", "n_texts", "joined", "least"])


def links_at(documents: DataFrame, texts: DataFrame, threshold: float, length: int, known: int) -> DataFrame:
    """``verified`` links of all ``texts`` that meet at prefixes of ``length``, without those that did at ``known``."""
    clusters = connected_components(meetings(texts, length)).select("node", F.col("component").alias("cluster"))
    members = texts.join(clusters, "node")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(blocks, "cluster").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    members = members.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    members = members.select("node", "copies", "labels", "cluster", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    found = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(members, "node")
    keys = ["cluster", "low", "high"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            yield from verified(table, threshold, length, known).to_batches()

    dealt = found.repartition(*keys).sortWithinPartitions(*keys)
    return stored(map_batches(dealt, verify, "node long, n_links long, n_texts long, joined long, least double"))


def forest_links(documents: DataFrame, texts: DataFrame, threshold: float, recall: float) -> tuple[DataFrame, list[int]]:
    """All links found, and the prefix lengths that it took."""
    lengths, found, least = [LABEL_BYTES], [], None
    while True:
        found.append(links_at(documents, texts, threshold, lengths[-1], (LABEL_BYTES + 1, *lengths)[-2]))
        least = min((x for x in (least, found[-1].agg(F.min("least")).first()[0]) if x is not None), default=None)
        # Without any link there is nothing to go by but the threshold.
        length = prefix_length(threshold if least is None else least, recall)
        if length >= lengths[-1]:
            return reduce(DataFrame.unionByName, found), lengths
        lengths.append(length)


def similar_documents(documents: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Near-duplicate class and number of links of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word runs is ``threshold`` or more. Words are runs of ASCII letters and
    digits and of non-ASCII characters, A to Z as lower case; fewer than five words
    are one run. Returns, for each row of ``documents`` (``doc_id``, ``text``):

    * ``doc_id``
    * ``class_id``: the smallest ``doc_id`` that links lead to from here, or its own
    * ``n_links``: how many other documents it is linked to, copies included
    * ``text_id``: the smallest ``doc_id`` with the same words in the same order
    * ``n_texts``: how many different texts it is linked to

    Documents without a word (null and empty texts too) and rows with a null id have
    no links; the latter have null classes. Ids should be unique: rows that share
    one are taken for one document in their classes.
    """
    signed = stored(signatures(documents))
    same = signed.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("labels").alias("labels"))
    texts = stored(same)
    links, _ = forest_links(documents, texts, threshold, recall)
    classes = connected_components(links.select("node", "joined")).select("node", F.col("component").alias("class_id"))
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"), F.sum("n_texts").alias("n_texts"))
    by_text = texts.select("key_a", "key_b", "node", "copies").join(counts, "node", "left").join(classes, "node", "left")
    by_document = signed.select("doc_id", "key_a", "key_b").distinct().join(by_text, ["key_a", "key_b"]).select(
        "doc_id", F.coalesce("class_id", "node").alias("class_id"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("node").alias("text_id"), F.coalesce("n_texts", F.lit(0)).alias("n_texts"),
    )
    own = F.col("doc_id").cast("long")
    return documents.select("doc_id").join(by_document, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", own).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("text_id", own).alias("text_id"), F.coalesce("n_texts", F.lit(0)).alias("n_texts"),
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id; rows with a null id all stay."""
    kept = similar_documents(documents).where("doc_id = class_id").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi").unionByName(documents.where("doc_id is null"))


def similar_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
