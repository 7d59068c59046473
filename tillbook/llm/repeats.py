"""Removal of long repeated strings, with the interval tree of an enhanced suffix array.

Any two equal windows of ``length`` bytes have the same smallest hash among their
short strings, the window's anchor. So a text is cut into segments of successive
windows with one anchor. Only segments whose anchor occurs again elsewhere are
looked at. Of equal segments one is compared for all; the others share an anchor
and meet in one group.

There, the suffixes that begin at the anchor are sorted and their common prefixes
taken. A scan with a stack visits every interval of the common-prefix tree: all
suffixes that agree for so many bytes, not just neighbours. Within an interval
a second scan does the same with the text to the left. Each set of occurrences
that differ in the next byte on both sides is a maximal repeat. Removal takes what
these cover, for which each suffix's closest neighbour to the left is enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import PART_BYTES, text_parts, utf8, whole_groups
from tillbook.llm.hashing import RangeHashes
from tillbook.llm.storage import stored

LENGTH, ANCHOR = 400, 32
#: An anchor with more segments than this has its windows compared by hash instead of in one group.
GROUP = 20_000
#: Windows of a text that are hashed at once, and the most in one segment, as where one letter goes on and on.
PIECE, WINDOWS = 1 << 20, 4096


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` successive values."""
    rows = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, first window, number of windows, hash, and whether the anchor occurs twice, of a text's segments."""
    ranges = RangeHashes(data)
    hashes = ranges.of(slice(0, len(data) - ANCHOR + 1), slice(ANCHOR, None))
    least = sliding_minimum(hashes, length - ANCHOR + 1)
    run = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    within = np.arange(len(least)) - np.repeat(run, np.diff(np.append(run, len(least))))
    first = np.flatnonzero(within % WINDOWS == 0)
    count = np.diff(np.append(first, len(least)))
    leaves = hashes[: len(least)] == least  # the anchor is at the window's start, and not in the next one
    leaves[first + count - 1] = False
    codes = ranges.of(first, first + count + length - 1)
    return least[first].view(np.int64), first, count, codes.view(np.int64), np.add.reduceat(leaves, first, dtype=np.int64) > 0


def rows_of(data: np.ndarray, at: np.ndarray, step: int, stop: np.ndarray, width: int) -> np.ndarray:
    """The bytes from each place on, forward or backward up to ``stop``; 255, which no text has, after that."""
    out = np.empty((len(at), width), np.uint8)
    for a in range(0, len(at), 4096):
        steps = at[a : a + 4096, None] + step * np.arange(width)
        inside = steps < stop[a : a + 4096, None] if step > 0 else steps >= stop[a : a + 4096, None]
        out[a : a + 4096] = np.where(inside, data[np.clip(steps, 0, len(data) - 1)], np.uint8(255))
    return out


def sorted_with_prefixes(rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows as strings, and how many bytes each shares with the one before it."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")
    same = np.zeros(len(rows), np.int64)
    for a in range(1, len(rows), 8192):
        one, two = rows[order[a - 1 : a + 8191]], rows[order[a : a + 8192]]
        differ = one[: len(two)] != two
        same[a : a + 8192] = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    same[1:] = np.minimum(same[1:], np.minimum(sizes[order[1:]], sizes[order[:-1]]))
    return order, same


class LeftTexts:
    """How far the texts to the left of any suffixes agree."""

    def __init__(self, rows: np.ndarray, sizes: np.ndarray):
        order, same = sorted_with_prefixes(rows, sizes)
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.levels = [same]
        while 2 << len(self.levels) - 1 < len(same):
            half, last = 1 << len(self.levels) - 1, self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))
        self.levels = [np.pad(x, (0, len(same) - len(x))) for x in self.levels]
        self.table = np.stack(self.levels)

    def common(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """How much the left texts at two places of their order share, for each ``low`` and the ``high`` after it."""
        low, high = low + 1, high + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        return np.minimum(self.table[level, low], self.table[level, high - (1 << level)])

    def beside(self) -> np.ndarray:
        """How much the left text of each suffix shares with that of the suffix before it."""
        one, two = self.rank[:-1], self.rank[1:]
        return np.insert(self.common(np.minimum(one, two), np.maximum(one, two)), 0, -1)

    def ordered(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The members in the order of their left texts, and how much each shares with the one before it."""
        rank = self.rank[members]
        order = np.argsort(rank)
        rank = rank[order]
        return members[order], np.insert(self.common(rank[:-1], rank[1:]), 0, -1)


def intervals(prefixes: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(common bytes, first, last) of all intervals of the common-prefix tree with at least ``least`` bytes."""
    stack: list[tuple[int, int]] = []
    for i, shared in enumerate([*prefixes[1:].tolist(), -1]):
        first = i
        while stack and stack[-1][0] > shared:
            size, first = stack.pop()
            yield size, first, i
        if shared >= least and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def beside_equal(shared: np.ndarray, least: int) -> np.ndarray:
    """Which of some sorted strings share at least ``least`` bytes with the one before or after."""
    return (shared >= least) | np.append(shared[1:] >= least, False)


class SharedAnchors:
    """All places of the anchors of some segments; those with all their surroundings in common are one entry."""

    def __init__(self, anchors: np.ndarray, copied: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int):
        self.data, self.offsets, self.length = data, offsets, length
        self.hashes = RangeHashes(data)
        owner = np.repeat(np.arange(len(anchors)), np.diff(offsets))
        size = max(0, len(data) - ANCHOR + 1)
        at = np.flatnonzero(self.hashes.of(slice(0, size), slice(ANCHOR, None)).view(np.int64) == anchors[owner[:size]])
        self.at = at = at[at + ANCHOR <= offsets[owner[at] + 1]]
        self.owner = owner = owner[at]
        left, right = np.maximum(offsets[owner], at - length + ANCHOR), np.minimum(offsets[owner + 1], at + length)
        around = np.stack([self.hashes.of(left, at), self.hashes.of(at, right), (at - left).astype(np.uint64)], 1)
        _, one, entry, count = np.unique(around, axis=0, return_index=True, return_inverse=True, return_counts=True)
        self.entry = entry.ravel()
        self.first, self.left, self.right = at[one], left[one], right[one]
        self.often = count > 1
        self.often[self.entry[copied[owner]]] = True

    def whole(self) -> np.ndarray:
        """Entries that are repeats with all their surroundings."""
        return np.flatnonzero(self.often & (self.right - self.left >= self.length))

    def agreements(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Suffixes that belong to long enough repeats, for each interval of the common-prefix tree.

        Gives the common bytes, the places of the suffixes in the order of their left texts,
        how much of these each shares with the one before it, and for all places the
        entries and common prefixes.
        """
        at, length = self.first, self.length
        order, prefixes = sorted_with_prefixes(rows_of(self.data, at, 1, self.right, length), self.right - at)
        near = beside_equal(prefixes, ANCHOR)
        if not near.any():
            return
        order, prefixes = order[near], prefixes[near]
        lefts = LeftTexts(rows_of(self.data, at[order] - 1, -1, self.left[order], length - ANCHOR), (at - self.left)[order])
        beside = lefts.beside()
        for shared, first, last in intervals(prefixes, ANCHOR):
            if last == first + 1:  # two suffixes need no order
                if beside[last] >= length - shared:
                    yield shared, np.array([first, last]), np.array([-1, beside[last]]), order, prefixes
                continue
            members, agree = lefts.ordered(np.arange(first, last + 1))
            near = beside_equal(agree, length - shared)
            if near.any():
                yield shared, members[near], agree[near], order, prefixes

    def repeats(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Maximal repeats: how far each goes to the left and right of the anchor, and its entries."""
        for entry in self.whole():
            yield int(self.first[entry] - self.left[entry]), int(self.right[entry] - self.first[entry]), np.array([entry])
        for shared, members, agree, order, prefixes in self.agreements():
            for left, a, b in intervals(agree, self.length - shared):
                inside = members[a : b + 1]
                if prefixes[inside.min() + 1 : inside.max() + 1].min() == shared:  # else all go on alike to the right
                    yield left, shared, order[inside]

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(segment, start, end) of what the repeats cover. All of an entry hold its anchor, so they are one run.

        The longest repeat of a suffix to the left is the one with its closest neighbour
        there, so the repeats of an interval needn't be listed.
        """
        before, after = np.zeros(len(self.first), np.int64), np.zeros(len(self.first), np.int64)
        whole = self.whole()
        before[whole], after[whole] = (self.first - self.left)[whole], (self.right - self.first)[whole]
        for shared, members, agree, order, _ in self.agreements():
            entries, left = order[members], agree.copy()
            left[:-1] = np.maximum(agree[:-1], np.where(agree[1:] >= self.length - shared, agree[1:], 0))
            before[entries] = np.maximum(before[entries], left)
            after[entries] = np.maximum(after[entries], shared)
        which = np.flatnonzero(after[self.entry])
        entry, owner = self.entry[which], self.owner[which]
        place = self.at[which] - self.offsets[owner]
        return joined(owner, place - before[entry], place + after[entry])

    def groups(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(hash, bytes, segments, starts) of each repeat with all its occurrences."""
        by_entry = np.argsort(self.entry, kind="stable")
        bounds = np.searchsorted(self.entry[by_entry], np.arange(len(self.first) + 1))
        for left, right, entries in self.repeats():
            which = np.concatenate([by_entry[bounds[e] : bounds[e + 1]] for e in entries])
            start, owner = self.at[which] - left, self.owner[which]
            code = self.hashes.of(start[:1], start[:1] + left + right).view(np.int64)[0]
            yield int(code), left + right, owner, start - self.offsets[owner]


def joined(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans with those of one owner that touch or overlap made one."""
    if not len(owner):
        return owner, start, end
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    far = int(end.max()) + 2
    reach = np.maximum.accumulate(end + owner * far)
    new = np.flatnonzero(np.concatenate(([True], start[1:] + owner[1:] * far > reach[:-1])))
    return owner[new], start[new], reach[np.append(new[1:], len(owner)) - 1] - owner[new] * far


def text_segments(texts: DataFrame, length: int) -> DataFrame:
    """The segments of all texts, long texts piece by piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for i in np.flatnonzero(np.diff(offsets) >= length):
                for a in range(int(offsets[i]), int(offsets[i + 1]) - length + 1, PIECE):
                    anchor, first, *others = segments(data[a : min(a + PIECE + length - 1, offsets[i + 1])], length)
                    digest = pa.repeat(batch.column(0)[int(i)], len(anchor))
                    columns = [digest, *map(pa.array, (anchor, first + a - offsets[i], *others))]
                    yield pa.RecordBatch.from_arrays(columns, ["digest", "anchor", "first", "windows", "code", "twice"])

    return texts.select("digest", "text").mapInArrow(cut, "digest string, anchor long, first long, windows long, code long, twice boolean")


def shared_segments(texts: DataFrame, length: int, group: int) -> tuple[DataFrame, DataFrame]:
    """Segments whose anchor occurs again, and the bytes of those that are compared: one of all equal ones.

    In the first table, ``segment`` names the one that is compared and ``copied`` says
    whether there are others like it.
    """
    found = stored(text_segments(texts, length))
    place = F.xxhash64("digest", "first")
    anchors = found.groupBy("anchor").agg(F.min(place).alias("one"), F.max(place).alias("other"), F.max("twice").alias("twice"), F.count("*").alias("n"))
    anchors = anchors.where("twice or one <> other").select("anchor", (F.col("n") > group).alias("crowded"))
    again = stored(found.join(anchors, "anchor").select("digest", "anchor", "first", "windows", "code", "crowded", place.alias("place")))
    alike = ["anchor", "code", "windows"]
    copies = again.groupBy(alike).agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = again.join(copies, alike, "left").withColumns({"segment": F.coalesce("kept", "place"), "copied": F.col("kept").isNotNull()})
    fields = ["segment", "anchor", "crowded", "copied"]
    wanted = again.where("segment = place").groupBy("digest").agg(F.collect_list(F.struct(*fields, "first", "windows")).alias("segments"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for begin, own in zip(offsets[:-1].tolist(), batch.column(1).to_pylist(), strict=True):
                parts = [data[begin + s["first"] : begin + s["first"] + s["windows"] + length - 1].tobytes() for s in own]
                yield pa.RecordBatch.from_arrays([*(pa.array([s[c] for s in own]) for c in fields), pa.array(parts, pa.binary())], [*fields, "part"])

    parts = texts.join(wanted, "digest").select("text", "segments").mapInArrow(extract, "segment long, anchor long, crowded boolean, copied boolean, part binary")
    return again.select("digest", "first", "windows", "segment", "copied"), stored(parts)


def by_anchor(parts: DataFrame, length: int, step: Callable[[SharedAnchors, np.ndarray], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``step`` makes of the segments that share anchors, and of their names."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor"]):
            data, offsets = utf8(table["part"])
            anchors, names, copied = (table[c].to_numpy() for c in ("anchor", "segment", "copied"))
            edges = np.append(np.flatnonzero(np.diff(anchors)) + 1, len(anchors))
            a = 0
            while a < len(anchors):  # as many whole groups at once as make up a small part
                b = int(edges[min(np.searchsorted(offsets[edges], offsets[a] + PART_BYTES // 2), len(edges) - 1)])
                shared = SharedAnchors(anchors[a:b], copied[a:b], data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
                yield from step(shared, names[a:b])
                a = b

    dealt = parts.where("not crowded").select("anchor", "segment", "copied", "part").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(match, schema)


def crowded_windows(parts: DataFrame, length: int) -> DataFrame:
    """``segment``, ``start`` and hash of each repeated window under a crowded anchor; equal ones are combined before they are sent."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_parts(batch.column(2)):
                hashes, names, copied = RangeHashes(data), batch.column(0)[rows], batch.column(1)[rows]
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                    at = np.arange(a, b - length + 1)
                    codes = [pa.array(hashes.of(at, at + half).view(np.int64)) for half in (length, length - ANCHOR)]
                    columns = [pa.repeat(names[i], len(at)), pa.repeat(copied[i], len(at)), pa.array(at - a), *codes]
                    yield pa.RecordBatch.from_arrays(columns, ["segment", "copied", "start", "code", "code_b"])

    each = parts.where("crowded").select("segment", "copied", "part").mapInArrow(windows, "segment long, copied boolean, start long, code long, code_b long")
    place = F.xxhash64("segment", "start")
    common = each.groupBy("code", "code_b").agg(F.min(place).alias("one"), F.max(place).alias("other"), F.max("copied").alias("copied"))
    return each.drop("copied").join(common.where("copied or one <> other").select("code", "code_b"), ["code", "code_b"]).select("segment", "start", "code")


def repeated_spans(texts: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """``digest``, ``start`` and ``end`` of all strings of at least ``length`` bytes that occur again.

    ``texts`` has each different text once, with its ``digest``.
    """
    again, parts = shared_segments(texts, length, group)

    def spans(shared: SharedAnchors, names: np.ndarray) -> Iterator[pa.RecordBatch]:
        which, start, end = shared.spans()
        yield pa.RecordBatch.from_arrays([pa.array(names[which]), pa.array(start), pa.array(end)], ["segment", "start", "end"])

    found = by_anchor(parts, length, spans, "segment long, start long, end long")
    found = found.unionByName(crowded_windows(parts, length).select("segment", "start", (F.col("start") + length).alias("end")))
    single = again.where("not copied").join(found, "segment").select("digest", F.col("first") + F.col("start"), F.col("first") + F.col("end"))
    # Segments with copies are repeats as they are.
    return again.where("copied").select("digest", F.col("first").alias("start"), (F.col("first") + F.col("windows") + length - 1).alias("end")).union(single)


def repeat_groups(documents: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """All occurrences of the maximal repeats of at least ``length`` bytes.

    Returns ``repeat`` (a hash of the string), ``n_bytes``, ``doc_id`` and ``start`` (in
    UTF-8 bytes), one row for each occurrence. A repeat is maximal if its occurrences
    differ in the next byte on both sides. One with several anchors is listed in parts
    that overlap, one for each anchor, and under an anchor with over ``group`` segments
    it is listed as windows of ``length`` bytes; each part has all its own occurrences.
    Equal texts are compared once: copies of a document are listed with the repeats
    that it shares with other texts or holds twice. Null counts as empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.sha1("text"))
    again, parts = shared_segments(texts.select("digest", "text").dropDuplicates(["digest"]), length, group)

    def groups(shared: SharedAnchors, names: np.ndarray) -> Iterator[pa.RecordBatch]:
        for code, size, which, start in shared.groups():
            columns = [pa.repeat(code, len(which)), pa.repeat(size, len(which)), pa.array(names[which]), pa.array(start)]
            yield pa.RecordBatch.from_arrays(columns, ["repeat", "n_bytes", "segment", "start"])

    found = by_anchor(parts, length, groups, "repeat long, n_bytes long, segment long, start long")
    windows = crowded_windows(parts, length).select(F.col("code").alias("repeat"), F.lit(length).cast("long").alias("n_bytes"), "segment", "start")
    places = found.unionByName(windows).join(again, "segment").select("repeat", "n_bytes", "digest", (F.col("first") + F.col("start")).alias("start")).distinct()
    return places.join(texts.select("digest", "doc_id"), "digest").select("repeat", "n_bytes", "doc_id", "start")


def without_repeats(documents: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which occurs anywhere else too.

    Texts are taken as UTF-8 bytes, null as empty. Occurrences may overlap and may
    lie in one document, never across two; they are judged on the texts as given.
    Returns for each row of ``documents`` its ``doc_id`` (null and repeated ids are
    fine), ``kept`` (the other bytes, binary, since a character may be cut),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs). A copy of another
    document loses everything unless it is shorter than ``length``.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.sha1("text"))
    counts = texts.groupBy("digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    single = texts.join(counts, "digest").where("first <=> doc_id").dropDuplicates(["digest"])
    spans = stored(repeated_spans(single.select("digest", "text"), length, group))
    spans = spans.groupBy("digest").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = texts.join(counts.select("digest", "copies"), "digest").join(spans, "digest", "left").select("doc_id", "text", (F.col("copies") > 1).alias("copied"), "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_parts(batch.column(1)):
                kept, removed, runs = [], [], []
                for a, b, copied, found in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column(2)[rows].to_pylist(), batch.column(3)[rows], strict=True):
                    if copied and b - a >= length:
                        start, end = np.array([0]), np.array([b - a])
                    elif found.is_valid:
                        start, end = (found.values.field(i).to_numpy() for i in (0, 1))
                        _, start, end = joined(np.zeros(len(start), np.int64), start, end)
                    else:
                        start = end = np.zeros(0, np.int64)
                    edges = zip([0, *end.tolist()], [*start.tolist(), b - a], strict=True)
                    kept.append(b"".join(data[a + x : a + y].tobytes() for x, y in edges))
                    removed.append(int((end - start).sum()))
                    runs.append(len(start))
                columns = [pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(remove, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def repeats_removed_at(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of ``documents`` without repeated strings of 400 bytes."""
    kept = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
