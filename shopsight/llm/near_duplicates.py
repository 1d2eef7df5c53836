"""Groups of documents whose word shingles overlap almost completely.

A document is the set of its shingles (runs of four words, if not asked
otherwise), and two documents are linked when the Jaccard similarity of their
sets is at least a percentage (85), which must be over 50. ``near_duplicates``
finds every link's component exactly, without comparing all pairs:

1. Documents with equal sets become one set.
2. Shingles are ordered from rare to frequent. Two linked sets differ in few
   shingles, so the first ones of that order (the prefix) must meet. Rare
   shingles are indexed singly. Frequent ones fall into small groups, and the
   prefix is extended by one shingle for each group, so that linked sets share
   a single rare shingle or two frequent ones of one group; pairs of frequent
   shingles are indexed, which are far rarer than either.
3. The sets that share an index entry form a cell around the smallest of them.
   Each is compared with that one alone, which joins a large group of copies in
   as many comparisons as it has members.
4. Only members that are still apart from others of their cell are compared
   with those. Cells are cut into tiles of bounded size, so no cell and no group
   of copies meets in one task.

All sets that share an entry are thereby compared or already connected, so no
link is lost. Sets and shingles are known by 64-bit hashes. The frequencies only
steer the work: which shingles count as frequent never changes the result.

A null or empty text has no shingles and is linked with nothing. A text of fewer
words than a shingle has one, its whole sequence. Rows that repeat an id and
text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.components import components
from shopsight.llm.hash_filter import HashFilter
from shopsight.llm.selection import document_key, identified, only, without
from shopsight.llm.stored import stored
from shopsight.llm.texts import FOLDED_SPACED_WORDS, mix, sequence_hashes, text_blocks, words_of

SHINGLE_WORDS = 4
PERCENT = 85

#: From how many sets on a shingle counts as frequent, and as very frequent.
FREQUENT = 16
VERY_FREQUENT = 1024
#: Shingles counted together before those seen once are left out of the count.
COUNTED_AT_ONCE = 4_000_000
#: Shingles on either side of one tile of comparisons.
TILE_SHINGLES = 1_000_000

_MEMBER = ["cell", "rows", "columns", "left", "label", "set_id", "size"]


def shingle_sets(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, in the order of their hashes."""
    for block in text_blocks(column):
        words = words_of(block, FOLDED_SPACED_WORDS)
        shingles = sequence_hashes(words.hashes, shingle_words)
        for begin, end in zip(words.row_words[:-1], words.row_words[1:], strict=True):
            if end - begin >= shingle_words:
                yield np.unique(shingles[begin : end - shingle_words + 1])
            else:
                yield sequence_hashes(words.hashes[begin:end], end - begin) + np.uint64(end - begin) if end > begin else shingles[:0]


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a set."""
    total = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True, dtype=np.uint64)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def _fewest_different(size: int, percent: int) -> int:
    """One more than the shingles that a linked set of this size may lack."""
    return size - -(-percent * size // 100) + 1


def _unique_sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """The sets of a task's texts, leaving out most repetitions."""
    seen: set[int] = set()
    for batch in batches:
        for shingles in shingle_sets(batch["text"], shingle_words):
            own = set_id(shingles)
            if own not in seen:
                seen.add(own)
                yield own, shingles
        if len(seen) > 1_000_000:
            seen.clear()


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles in each of at least as many slots as there are shingles, as bytes.

    Two bitmaps of one width differ in no more slots than their sets differ in
    shingles, which rules most unlinked pairs out. A wider bitmap folds in half.
    """
    width = 64 << (len(shingles) >> 6).bit_length()
    slots = np.bincount((shingles & np.uint64(width - 1)).view(np.int64), minlength=width)
    return np.packbits(slots & 1 == 1, bitorder="little")


def _repeated(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(np.concatenate([*sets, np.empty(0, np.uint64)]))
    firsts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))[: len(values)]
    counts = np.diff(np.append(firsts, len(values)))
    return values[firsts[counts > 1]].view(np.int64), counts[counts > 1]


def _scan(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Each row's set, size and bitmap; and, where ``shingle`` is not null, how many sets hold a shingle.

    A shingle is counted as far as it occurs twice in one stretch of the input.
    One of many documents does so somewhere; the others need no count.
    """
    names = ["doc_id", "set_id", "size", "bitmap", "shingle", "n"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def batch_of(**given) -> pa.RecordBatch:
        rows = len(next(iter(given.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array(given[c], k) if c in given else pa.nulls(rows, k) for c, k in zip(names, kinds, strict=True)], names
        )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        waiting, waiting_size = [], 0
        for batch in batches:
            ids, sizes, bitmaps = [], [], []
            for shingles in shingle_sets(batch["text"], shingle_words):
                own = set_id(shingles)
                ids.append(own)
                sizes.append(len(shingles))
                bitmaps.append(bitmap(shingles).tobytes())
                if own not in seen:
                    seen.add(own)
                    waiting.append(shingles.copy())
                    waiting_size += len(shingles)
                if waiting_size > COUNTED_AT_ONCE:
                    shingle, n = _repeated(waiting)
                    yield batch_of(shingle=shingle, n=n)
                    waiting, waiting_size = [], 0
                    seen.clear()
            yield batch_of(doc_id=batch["doc_id"], set_id=ids, size=sizes, bitmap=bitmaps)
        shingle, n = _repeated(waiting)
        yield batch_of(shingle=shingle, n=n)

    return docs.mapInArrow(measure, "doc_id long, set_id long, size long, bitmap binary, shingle long, n long")


def index_entries(shingles: np.ndarray, frequency: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The entries under which a set is indexed.

    ``frequency`` is 0 for a rare shingle, 1 for a frequent and 2 for a very
    frequent one. Pairs of frequent shingles are indexed by band of size (powers
    of two), for sets near the end of a band in the next one too.
    """
    size = len(shingles)
    if 100 * size < percent * (size + 1):
        return shingles[:0]  # different sets of this size are never linked
    needed = _fewest_different(size, percent)
    rare = shingles[frequency == 0][:needed]
    if len(rare) == needed:
        return rare
    band = size.bit_length() - 1
    entries = [rare]
    for own in (band, band + 1):
        if own > band and percent << own > 100 * size:
            break
        salt = np.uint64(own * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        rest, often = shingles[frequency > 0], frequency[frequency > 0].astype(np.uint64)
        groups = np.uint64(max(1, (1 << own) // 8))
        group = often * groups + mix(rest) % groups
        order = np.argsort(group, kind="stable")
        rest, group = rest[order], group[order]
        # The first of a group may meet alone; every further one makes a pair or differs.
        further = np.append(False, group[1:] == group[:-1])
        last = int(np.searchsorted(np.cumsum(further), needed - len(rare)))
        rest, group = mix(rest[: last + 1] + salt), group[: last + 1]
        bounds = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        for begin, end in zip(bounds, np.append(bounds[1:], len(group)), strict=True):
            one, other = np.triu_indices(end - begin, 1)
            entries.append(mix(rest[begin + one] * np.uint64(3) + rest[begin + other]))
    return np.concatenate(entries)


def _entries(
    docs: DataFrame, frequent: HashFilter, very_frequent: HashFilter, wanted: HashFilter | None, shingle_words: int, percent: int
) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            owners = np.repeat(np.array(ids, np.int64), [len(e) for e in entries])
            found = np.concatenate([*entries, np.empty(0, np.uint64)])
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(owners)], ["entry", "set_id"])

        ids, entries, size = [], [], 0
        for own, shingles in _unique_sets(batches, shingle_words):
            often = frequent.may_contain(shingles).astype(np.int8)
            found = index_entries(shingles, often + (often & very_frequent.may_contain(shingles)), percent)
            if wanted is not None:
                found = found[wanted.may_contain(found)]
            ids.append(own)
            entries.append(found)
            size += len(found)
            if size > 200_000:
                yield rows()
                ids, entries, size = [], [], 0
        yield rows()

    return docs.select("text").mapInArrow(index, "entry long, set_id long")


def _sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``set_id`` and ``shingles`` of the wanted sets (``set_id``, and ``doc_id`` of one document that has it)."""
    chosen = HashFilter(wanted.select(F.xxhash64("doc_id").alias("key")), "key")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            batch = batch.filter(pa.array(chosen.may_contain(keys)))
            sets = list(shingle_sets(batch["text"], shingle_words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([set_id(x) for x in sets], pa.int64()),
                    pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "set_id", "shingles"],
            )

    return (
        docs.select("doc_id", F.xxhash64("doc_id").alias("key"), "text")
        .mapInArrow(pick, "doc_id long, set_id long, shingles array<long>")
        .join(wanted, ["doc_id", "set_id"])
        .select("set_id", "shingles")
    )


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile, from batches that are sorted by tile."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch[c].to_numpy() for c in ("cell", "rows", "columns")], axis=1)
        bounds = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for begin, end in zip(np.append(0, bounds), np.append(bounds, len(batch)), strict=True):
            if waiting and tuple(keys[begin]) != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            last = tuple(keys[begin])
            waiting.append(batch.slice(begin, end - begin))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _folded(words: np.ndarray, width: int) -> np.ndarray:
    while words.shape[1] > width:
        half = words.shape[1] // 2
        words = words[:, :half] ^ words[:, half:]
    return words


def _may_link(tiles: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The members that their bitmaps allow a link with one of another label on the other side."""
    for tile in _tiles(tiles):
        left = tile["left"].to_numpy()
        labels, sizes = tile["label"].to_numpy(), tile["size"].to_numpy()
        bitmaps = [np.frombuffer(b, np.uint64) for b in tile["bitmap"].to_pylist()]
        widths = np.array([len(b) for b in bitmaps])
        possible = np.zeros(len(left), bool)
        for width in np.unique(widths[left]):
            one = np.flatnonzero(left & (widths == width))
            words = np.stack([bitmaps[i] for i in one])
            # Linked sets are of nearly the same size, so their widths are at most one step apart.
            for k in np.flatnonzero(~left & (widths >= width // 2) & (widths <= width * 2)):
                own = bitmaps[k][None, :]
                narrow = min(width, widths[k])
                apart = np.bitwise_count(_folded(words, narrow) ^ _folded(own, narrow)).sum(axis=1, dtype=np.int64)
                # Of two sets with d different shingles, (sizes - d) / (sizes + d) is the similarity.
                both = sizes[one] + sizes[k]
                apart = np.maximum(apart, np.abs(sizes[one] - sizes[k]))
                near = (100 * (both - apart) >= percent * (both + apart)) & (labels[one] != labels[k])
                possible[one[near]] = True
                possible[k] |= near.any()
        yield pa.RecordBatch.from_arrays(
            [tile[c].combine_chunks().filter(pa.array(possible)) for c in _MEMBER], names=_MEMBER
        )


def _joined_labels(tile: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of labels that belong together, for all linked sets of the two sides of a tile."""
    sides = []
    is_left = tile["left"].to_numpy()
    labels = tile["label"].to_numpy()
    lists = [np.asarray(x.values.to_numpy(), np.int64).view(np.uint64) for x in tile["shingles"]]
    for rows in (np.flatnonzero(is_left), np.flatnonzero(~is_left)):
        own = [lists[i] for i in rows]
        sizes = np.array([len(x) for x in own], np.int64)
        sides.append((labels[rows], sizes, np.concatenate([*own, np.empty(0, np.uint64)]), np.repeat(np.arange(len(own)), sizes)))
    (labels, sizes, values, owners), (other_labels, other_sizes, other_values, other_owners) = sides
    common = np.unique(other_values)
    shared = np.zeros((len(sizes), len(other_sizes)), np.int64)
    place, other_place = np.searchsorted(common, values), np.searchsorted(common, other_values)
    known = np.append(common, np.uint64(0))[place] == values
    width = max(1, 4_000_000 // (len(sizes) + len(other_sizes) + 1))
    for begin in range(0, len(common), width):
        here = known & (place >= begin) & (place < begin + width)
        there = (other_place >= begin) & (other_place < begin + width)
        one = np.zeros((len(sizes), min(width, len(common) - begin)), np.float32)
        other = np.zeros((len(other_sizes), one.shape[1]), np.float32)
        one[owners[here], place[here] - begin] = 1
        other[other_owners[there], other_place[there] - begin] = 1
        shared += (one @ other.T).astype(np.int64)
    linked = 100 * shared >= percent * (sizes[:, None] + other_sizes[None, :] - shared)
    final, other_final = labels, other_labels
    largest = np.iinfo(np.int64).max
    while linked.any():
        near = np.minimum(final, np.where(linked, other_final[None, :], largest).min(axis=1))
        other_near = np.minimum(other_final, np.where(linked, near[:, None], largest).min(axis=0))
        if (near == final).all() and (other_near == other_final).all():
            break
        final, other_final = near, other_near
    a, b = np.concatenate([labels, other_labels]), np.concatenate([final, other_final])
    return a[a != b], b[a != b]


def _compare(tiles: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for tile in _tiles(tiles):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _joined_labels(tile, percent)], ["a", "b"])


def _tiled(left: DataFrame, right: DataFrame) -> DataFrame:
    """Members of the two sides of each cell, every pair of which meets in one tile of bounded size."""
    both = left.withColumn("left", F.lit(True)).unionByName(right.withColumn("left", F.lit(False)))

    def cuts(is_left: bool) -> Column:
        return F.ceil(F.sum(F.when(F.col("left") == is_left, F.col("size"))) / TILE_SHINGLES).cast("int")

    counts = stored(
        both.groupBy("cell").agg(cuts(True).alias("n_rows"), cuts(False).alias("n_columns")).dropna()
    )
    place = F.xxhash64("set_id")
    every = F.sequence(F.lit(0), F.when(F.col("left"), F.col("n_columns")).otherwise(F.col("n_rows")) - 1)
    return (
        both.join(counts, "cell")
        .withColumn("other", F.explode(every))
        .withColumn("rows", F.when(F.col("left"), F.pmod(place, "n_rows").cast("int")).otherwise(F.col("other")))
        .withColumn("columns", F.when(F.col("left"), F.col("other")).otherwise(F.pmod(place, "n_columns").cast("int")))
        .select(_MEMBER)
    )


def _by_tile(rows: DataFrame) -> DataFrame:
    tile = ["cell", "rows", "columns"]
    return rows.repartition(*tile).sortWithinPartitions(*tile)


def _links(
    left: DataFrame, right: DataFrame, docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Edges between labels of linked sets, comparing ``left`` with ``right`` (cell, set_id, label, size) in each cell."""
    drawn = _by_tile(_tiled(left, right).join(sets.select("set_id", "bitmap"), "set_id"))
    kinds = "cell long, rows int, columns int, left boolean, label long, set_id long, size long"
    possible = stored(drawn.mapInArrow(partial(_may_link, percent=percent), kinds))
    wanted = stored(sets.select("doc_id", "set_id").join(possible, "set_id", "left_semi"))
    compared = _by_tile(possible.join(_sets(docs, wanted, shingle_words), "set_id"))
    return compared.mapInArrow(partial(_compare, percent=percent), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links.
    """
    no_id = F.lit(int(np.iinfo(np.int64).max))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), no_id).alias("doc_id"), F.col("text").cast("string"))
    scanned = stored(_scan(docs, shingle_words))
    documents = scanned.where(F.col("shingle").isNull()).select("doc_id", "set_id", "size", "bitmap")

    counts = scanned.where(F.col("shingle").isNotNull()).groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = stored(counts.where(F.col("n") >= FREQUENT))
    often = HashFilter(counts, "shingle"), HashFilter(counts.where(F.col("n") >= VERY_FREQUENT), "shingle")
    met = stored(
        _entries(docs, *often, None, shingle_words, percent)
        .groupBy("entry")
        .agg(F.min("set_id").alias("cell"), F.max("set_id").alias("last"))
        .where(F.col("cell") < F.col("last"))
        .select("entry", "cell")
    )
    found = _entries(docs, *often, HashFilter(met, "entry"), shingle_words, percent)
    members = stored(found.join(met, "entry").select("cell", "set_id").distinct())
    representatives = (
        documents.select("doc_id", "set_id")
        .join(members.select("set_id").distinct(), "set_id", "left_semi")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sets = stored(documents.join(representatives, ["set_id", "doc_id"], "left_semi").dropDuplicates(["set_id"]))
    cells = stored(members.join(sets.select("set_id", "size"), "set_id"))

    centre = F.col("cell") == F.col("set_id")
    labelled = cells.withColumn("label", F.col("set_id"))
    first = stored(components(_links(labelled.where(~centre), labelled.where(centre), docs, sets, shingle_words, percent)))

    roots = first.select(F.col("node").alias("set_id"), "root")
    labelled = stored(
        cells.where(~centre).join(roots, "set_id", "left").select("cell", "set_id", "size", F.coalesce("root", "set_id").alias("label"))
    )
    # What is still apart in a cell: members outside its most common component.
    common = (
        labelled.groupBy("cell", "label")
        .count()
        .groupBy("cell")
        .agg(F.max_by("label", F.struct("count", "label")).alias("most"), F.count("*").alias("labels"))
        .where(F.col("labels") > 1)
    )
    unsettled = stored(labelled.join(common, "cell"))
    apart = unsettled.where(F.col("label") != F.col("most"))
    columns = ["cell", "set_id", "size", "label"]
    second = _links(unsettled.select(columns), apart.select(columns), docs, sets, shingle_words, percent)
    merged = stored(components(second)).select(F.col("node").alias("root"), F.col("root").alias("final"))

    # Roots of the first round that later met others; sets of no component then are nodes of their own.
    nodes = roots.select("set_id", "root").unionByName(merged.select(F.col("root").alias("set_id"), "root")).distinct()
    final = stored(
        nodes.join(merged, "root", "left").groupBy("set_id").agg(F.min(F.coalesce("final", "root")).alias("component"))
    )
    grouped = stored(
        documents.join(final, "set_id", "left").select(
            "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "set_id").alias("component")
        )
    )
    smallest = stored(grouped.where(F.col("n_shingles") > 0).groupBy("component").agg(F.min("doc_id").alias("component_id")))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return grouped.join(smallest, "component", "left").select(
        F.nullif("doc_id", no_id).alias("doc_id"), "n_shingles", F.nullif(own, no_id).alias("component_id")
    )


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The document with the smallest id of every group, unchanged; a repeated row stays once."""
    keyed = identified(docs)
    groups = near_duplicates(keyed, shingle_words, percent).distinct()
    ids = docs.select(document_key().alias("doc_id"), F.col("doc_id").cast("long").alias("id"))
    ids = ids.groupBy("doc_id").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    members = stored(groups.join(ids, "doc_id"))
    # A document without an id stays only where its group has no other.
    order = F.struct(F.col("id").isNull(), "id", "doc_id")
    staying = members.groupBy("component_id").agg(F.min_by("doc_id", order).alias("doc_id"))
    left = without(docs, members.join(staying, "doc_id", "left_anti"))
    repeated = stored(members.where(F.col("copies") > 1).join(staying, "doc_id", "left_semi"))
    if repeated.isEmpty():
        return left
    once = only(docs, repeated).withColumn("_key", document_key()).dropDuplicates(["_key"]).drop("_key")
    return without(left, repeated).unionByName(once)


def document_groups(spark, data_dir: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
