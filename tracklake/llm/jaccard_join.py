"""Similarity join of documents by their word shingles (Jaccard), exact.

Two sets can only be similar when they differ by few elements. All elements
are dealt into more classes than that, by hash, so that similar sets have
exactly the same elements in at least one class. A set is looked up by what
it has in a class, mostly two elements or more. That is rarely shared by
chance, however many documents there are, while single elements are shared
by more sets the larger the corpus is.

* A set emits what it has in as many classes as there can be differences,
  and one more, those with the most and rarest elements first.
* A small set also emits every subset of two of its rarest elements, and if
  no large set can match it, nothing else.
* The few sets that have elements in too few classes emit their rarest
  elements one by one, to be found by each other.

The size at which sets count as large is chosen by cost, from the sizes of
all sets.

Rarity comes from a table of counters of fixed size, filled from all
documents. Any fixed order of elements gives the same result, so a coarse
count costs time at most. Documents with equal sets stand for one another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklake.llm.components import connected_components, marks_of, rows_marked, stored
from tracklake.llm.words import byte_table, pair_hashes, window_hashes, word_blocks

#: Words end at ASCII white space.
WORD_BYTES = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)

COUNTER_BITS = 21
_COUNTERS_PER_PART = 1 << 13
#: Keys spent on subsets, as a share of the keys of the inverted lists.
SUBSET_SHARE = 0.1
#: Numbers of 64 bits in a set's marks.
MARKS = 8
#: Least sizes of sets that share a division into classes, each three times the one before.
SIZE_BOUNDS = 3 ** np.arange(39, dtype=np.int64)
#: Lists expected to hold more sets than this are spread over several tasks.
LONG_LIST = 20_000


DESCRIBED = ["doc_id", "n", "set_id", "set_check", "part", "counts", "marks", "text_slot"]
#: Texts, by hash, are told apart as far as so many slots allow when some are to be read again.
TEXT_SLOTS = 1 << 24


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text.

    A text with fewer than `width` words has its whole word sequence as the
    only shingle; one without words has none.
    """
    for block in word_blocks(texts, WORD_BYTES):
        windows = window_hashes(block.hashes, width)
        for i in range(len(block.row_bounds) - 1):
            start, end = block.row_bounds[i], block.row_bounds[i + 1]
            if end - start >= width:
                own = np.sort(windows[start:end - width + 1])
                yield block.first_row + i, own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                yield block.first_row + i, window_hashes(block.hashes[start:end], max(1, end - start))


def _set_id(shingles: np.ndarray) -> np.ndarray:
    return np.frombuffer(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), dtype=np.int64)


def _marks(shingles: np.ndarray) -> np.ndarray:
    """For each of 64 * MARKS classes of elements, whether the set has an odd number of them.

    Every element that only one of two sets has changes one mark, so two sets
    differ by at least as many elements as marks.
    """
    odd = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % (64 * MARKS), minlength=64 * MARKS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _describe(width: int):
    """Rows for documents (id, set size, set id, marks, slot of the text) and, at the end of a partition, its counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        sizes = np.zeros(_COUNTERS_PER_PART, dtype=np.int64)
        for batch in batches:
            ids, n = np.zeros((len(batch), 2), np.int64), np.zeros(len(batch), np.int64)
            marks = np.zeros((len(batch), MARKS), np.int64)
            for row, shingles in shingle_sets(batch.column(1), width):
                n[row], ids[row], marks[row] = len(shingles), _set_id(shingles), _marks(shingles)
                sizes[min(len(shingles), len(sizes) - 1)] += 1
                np.add.at(counters, (shingles & np.uint64(len(counters) - 1)).astype(np.int64), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(ids[:, 0]), pa.array(ids[:, 1]),
                 pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * MARKS, marks.ravel()),
                 batch.column(2)], DESCRIBED)
        parts = [sizes, *counters.reshape(-1, _COUNTERS_PER_PART)]
        full = [i for i, x in enumerate(parts) if x.any()]
        for i in full:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                 pa.array([i], pa.int32()), pa.array([parts[i].astype(np.min_scalar_type(parts[i].max())).tobytes()], pa.binary()), pa.nulls(1, pa.list_(pa.int64())),
                 pa.nulls(1, pa.int64())], DESCRIBED)

    return run


def _added_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_COUNTERS_PER_PART, dtype=np.int64)
    for batch in batches:
        for counts in batch.column("counts"):
            buffer = counts.as_buffer()
            total += np.frombuffer(buffer, dtype=f"u{buffer.size // _COUNTERS_PER_PART}").astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                     ["part", "counts"])


def _corpus_counts(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counters of shingles (a fixed number) and the number of sets by size."""
    parts = described.where("part is not null").select("part", "counts").groupBy("part").applyInArrow(
        _added_up, "part int, counts binary")
    counters, sizes = np.zeros((1 << COUNTER_BITS) // _COUNTERS_PER_PART * _COUNTERS_PER_PART, np.int64), np.zeros(
        _COUNTERS_PER_PART, np.int64)
    for part, counts in parts.collect():
        values = np.frombuffer(counts, dtype=np.int64)
        if part == 0:
            sizes = values
        else:
            counters[(part - 1) * _COUNTERS_PER_PART:part * _COUNTERS_PER_PART] = values
    return counters, sizes


def _overlap(n, percent: int):
    """Least number of common elements that a set of n needs with any similar set."""
    return -(-n * percent // 100)


def largest_small_set(sizes: np.ndarray, percent: int) -> int:
    """Size up to which sets are looked up by subsets of two elements.

    Subsets are rarely shared by chance, even between short texts made of
    common phrases, but their number grows with the square of the size. The
    bound is the largest for which all subsets together cost no more than
    SUBSET_SHARE of the keys of the inverted lists.
    """
    n = np.arange(len(sizes))
    rare = n - _overlap(n, percent) + 1
    subsets = np.cumsum(sizes * rare * (rare + 1) / 2)
    return int(np.searchsorted(subsets, SUBSET_SHARE * (sizes * rare).sum(), side="right")) - 1


def _in_classes(shingles: np.ndarray, levels: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a set has in each class where it has elements: a hash, the level of the rarest one, and the place in line.

    Sorted hashes fall into classes in order, so each class is a run of them.
    """
    of = (shingles >> np.uint64(32)) * np.uint64(classes) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
    keys = pair_hashes(np.add.reduceat(shingles, starts), np.diff(np.append(starts, len(of))).astype(np.uint64))
    weight = np.minimum(np.add.reduceat(256 - levels, starts), 0xFFFF)
    return keys, np.minimum.reduceat(levels, starts), (0xFFFF - weight).astype(np.uint64) << np.uint64(48) | keys >> np.uint64(16)


def class_keys(shingles: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set, and the level of the rarest element behind each. Similar sets that differ share a key.

    A division into classes serves a range of sizes. A set uses that of its
    own range and those of smaller sets that can be similar. Each element that
    only one of two sets has spoils one class at most. So among the first
    classes in line, one more than there can be such elements, both sets have
    a common one, unless both have elements in too few classes.
    """
    n = len(shingles)
    own, lowest = (int(np.searchsorted(SIZE_BOUNDS, size, side="right")) - 1 for size in (n, _overlap(n, percent)))
    found, too_few = [], False
    for i in range(lowest, own + 1):
        largest = n * 100 // percent if i == own else int(SIZE_BOUNDS[i + 1]) - 1
        differences = (n + largest) * (100 - percent) // (100 + percent)
        if differences == 0:
            continue
        keys, rarest, line = _in_classes(shingles, levels, 1 + int(SIZE_BOUNDS[i]) * 6 // 5)
        if len(keys) > differences + 1:
            first = np.argpartition(line, differences)[:differences + 1]
            keys, rarest = keys[first], rarest[first]
        too_few |= len(keys) <= differences
        found.append((keys, rarest))
    if too_few:
        rare = np.sort(levels.astype(np.uint64) << np.uint64(56) | shingles >> np.uint64(8))[:n - _overlap(n, percent) + 1]
        found.append((rare, (rare >> np.uint64(56)).astype(np.int64)))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(found) == 1:
        return found[0]
    keys, first = np.unique(np.concatenate([k for k, _ in found]), return_index=True)
    return keys, np.concatenate([r for _, r in found])[first]


def _emit_keys(width: int, percent: int, rarity: np.ndarray, excess: np.ndarray, small: int):
    """(key, spread, set_id) for each distinct set."""
    mask = np.uint64(len(rarity) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        out: list[tuple] = []
        held = 0

        def flush():
            batch = pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([x[0] for x in out]).view(np.int64)), pa.array(np.concatenate([x[1] for x in out])),
                 pa.array(np.repeat(np.array([x[2] for x in out], np.int64), [len(x[0]) for x in out]))],
                ["key", "spread", "set_id"])
            out.clear()
            return batch

        for batch in batches:
            for _, shingles in shingle_sets(batch.column(0), width):
                n = len(shingles)
                if n < 2:
                    continue
                set_id = int(_set_id(shingles)[0])
                if set_id in seen:
                    continue
                seen.add(set_id)
                levels = rarity[shingles & mask].astype(np.int64)
                keys, spread = [], []
                if n <= small:
                    rare = np.sort(levels.astype(np.uint64) << np.uint64(56) | shingles >> np.uint64(8))[:n - _overlap(n, percent) + 2]
                    i, j = np.triu_indices(len(rare), 1)
                    keys.append(pair_hashes(rare[i], rare[j]))
                    spread.append(np.zeros(len(i), np.int32))
                if n > small * percent // 100:
                    own, rarest = class_keys(shingles, levels, percent)
                    parts = excess[rarest]
                    keys.append(own)
                    spread.append(np.where(parts > 1, 1 + (set_id & 0x7FFFFFFF) % parts, 0).astype(np.int32))
                out.append((np.concatenate(keys), np.concatenate(spread), set_id))
                held += len(out[-1][0])
                if held > 200_000:
                    yield flush()
                    held = 0
        if out:
            yield flush()

    return run


def _emit_sets(width: int, wanted: np.ndarray):
    """(set_id, shingles) of sets whose slot in the table of wanted sets (eight to a byte) is marked."""
    last_slot = 8 * len(wanted) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            out, held = [], 0
            for _, shingles in shingle_sets(batch.column(0), width):
                set_id = int(_set_id(shingles)[0])
                slot = set_id & last_slot
                if set_id in seen or not wanted[slot >> 3] >> (slot & 7) & 1:
                    continue
                seen.add(set_id)
                out.append((set_id, shingles.view(np.int64)))
                held += len(shingles)
                if held > 500_000:
                    yield _set_batch(out)
                    out, held = [], 0
            if out:
                yield _set_batch(out)

    return run


def _set_batch(sets: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum([len(s) for _, s in sets])]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in sets], pa.int64()),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([s for _, s in sets])))],
        ["set_id", "shingles"])


def _marked(ids: DataFrame, bits: int = 24) -> np.ndarray:
    """A table of fixed size (2^bits marks, eight to a byte) in which the slots of all given ids are set."""
    slot = F.col(ids.columns[0]).bitwiseAND((1 << bits) - 1)
    parts = ids.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << 15) - 1)).alias("bits"))
    marks = np.zeros((1 << bits - 15, 1 << 12), dtype=np.uint8)
    for part, packed in parts.collect():
        marks[part] = np.frombuffer(packed, dtype=np.uint8)
    return marks.ravel()


def _text_slot() -> Column:
    return F.xxhash64("text").bitwiseAND(TEXT_SLOTS - 1)


def _joined_to(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups (node, root) after further links (u, v)."""
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(links))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose sets are similar."""
    common = F.size(F.array_intersect("a", "b"))
    return stored(
        pairs.join(sets.select(F.col("set_id").alias("u"), F.col("shingles").alias("a")), "u")
        .join(sets.select(F.col("set_id").alias("v"), F.col("shingles").alias("b")), "v")
        .where(common * 100 >= (F.size("a") + F.size("b") - common) * percent)
        .select("u", "v"), "links")


def _may_be_similar(percent: int) -> Column:
    """Whether sizes (n, nv) and marks (marks, mv) of two sets allow them to be similar."""
    differences = sum((F.bit_count(F.col("marks")[i].bitwiseXOR(F.col("mv")[i])) for i in range(MARKS)), F.lit(0))
    return (F.least("n", "nv") * 100 >= F.greatest("n", "nv") * percent) & (
        differences * (100 + percent) <= (F.col("n") + F.col("nv")) * (100 - percent))


def _linked(lists: DataFrame, described: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Groups (node, root) of similar sets, for the sets that share a list (key, set_id, first).

    Comparing all members of a list with each other would take the square of
    its length. So each set is compared with one partner first, the least of
    the first members of its lists. Lists of which this connects all members
    need no further comparison, which leaves little even of a large group.

    Close texts share many lists. Of those with the same members, one is kept.
    In the others, members are compared with the first one of their list,
    then with the first thousand, then with 32 times as many, and so on, until
    each list is compared in full or holds one group only.

    Two sets are compared only if their sizes and marks allow them to be
    similar. Only such sets are made again from their texts. Where a list has
    many first members, each set again has one partner first, and others only
    as far as that leaves them in different groups.
    """
    slots = described.select("set_id", "text_slot")
    described = described.select("set_id", "n", "marks")
    other = described.select(F.col("set_id").alias("v"), F.col("n").alias("nv"), F.col("marks").alias("mv"))

    def sets_of(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.col("u").alias("set_id")).unionByName(pairs.select(F.col("v").alias("set_id"))).distinct()
        wanted = _marked(ids)
        likely = rows_marked(texts.select("text"), _text_slot(), marks_of(slots.join(ids, "set_id").select("text_slot")))
        return stored(
            likely.mapInArrow(_emit_sets(width, wanted), "set_id long, shingles array<long>").dropDuplicates(["set_id"]),
            "compared-sets")

    groups = lists.select(F.col("set_id").alias("node"), F.col("set_id").alias("root")).limit(0)
    partners = lists.groupBy("set_id").agg(F.min("first").alias("v")).where("set_id <> v")
    pairs = stored(partners.join(described, "set_id").join(other, "v").where(_may_be_similar(percent)).select(F.col("set_id").alias("u"), "v"), "pairs")
    if not pairs.isEmpty():
        groups = _joined_to(groups, _similar(pairs, sets_of(pairs), percent))
    compared = pairs

    lists = lists.select("key", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", "set_id", F.coalesce("root", "set_id").alias("grp"))
    tested, upto = 0, 1
    while True:
        open_lists = lists.groupBy("key").agg(
            F.min("grp").alias("a"), F.max("grp").alias("b"), F.count("*").alias("length"),
            F.bit_xor("set_id").alias("members"), F.sum(F.shiftright("set_id", 32)).alias("total")).where(
            (F.col("a") != F.col("b")) & (F.col("length") > tested + 1))
        open_lists = open_lists.groupBy("a", "b", "length", "members", "total").agg(F.min("key").alias("key")).select("key")
        lists = lists.join(open_lists, "key")
        lists = stored(lists if tested else lists.distinct().join(described, "set_id"), "lists")
        if lists.isEmpty():
            return groups
        ranked = lists.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("set_id")))
        heads = ranked.where((F.col("rank") > tested) & (F.col("rank") <= upto)).select(
            "key", F.col("set_id").alias("v"), F.col("n").alias("nv"), F.col("grp").alias("gv"), F.col("marks").alias("mv"))
        pairs = (
            lists.join(heads, "key")
            .where((F.col("grp") != F.col("gv")) & _may_be_similar(percent))
            .select(F.greatest("set_id", "v").alias("u"), F.least("set_id", "v").alias("v"))
            .distinct()
        )
        pairs = stored(pairs.join(compared, ["u", "v"], "left_anti"), "pairs")
        if not pairs.isEmpty():
            sets = sets_of(pairs)
            if tested:
                groups = _joined_to(groups, _similar(pairs.groupBy("u").agg(F.min("v").alias("v")), sets, percent))
                pairs = pairs.join(groups.select(F.col("node").alias("u"), F.col("root").alias("ru")), "u", "left").join(
                    groups.select(F.col("node").alias("v"), F.col("root").alias("rv")), "v", "left").where(
                    F.coalesce("ru", "u") != F.coalesce("rv", "v")).select("u", "v")
            groups = _joined_to(groups, _similar(pairs, sets, percent))
            lists = (
                lists.drop("grp").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                .select("key", "set_id", "n", "marks", F.coalesce("root", "set_id").alias("grp"))
            )
        tested, upto = upto, max(1000, upto * 32)


def similar_documents(documents: DataFrame, percent: int = 80, width: int = 5,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least percent/100.

    A document's set holds its distinct runs of `width` words (split at ASCII
    white space, A-Z lower-cased); shorter texts have one element, their whole
    word sequence. Returns one row per input row: the id column (as long),
    n_shingles and component_id, the least id in its group. Texts that are
    null or have no words are similar to nothing and keep their own id. Rows
    with a null id take part; their component_id is null if no member has an
    id. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    described = stored(
        texts.withColumn("text_slot", _text_slot()).mapInArrow(_describe(width), "doc_id long, n long, set_id long, set_check long, part int, counts binary, marks array<long>, text_slot long"),
        "sets")
    counters, sizes = _corpus_counts(described)
    small = largest_small_set(sizes, percent)
    usual = counters.sum() / len(counters)
    rarity = np.minimum(np.log2(1 + counters) * 6, 255).astype(np.uint8)
    excess = np.maximum(1, (2.0 ** (np.arange(256) / 6) - 2 * usual) // LONG_LIST).astype(np.int64)

    keys = texts.select("text").mapInArrow(_emit_keys(width, percent, rarity, excess, small), "key long, spread int, set_id long")
    same_key = Window.partitionBy("key", "spread")
    lists = stored(
        keys.withColumn("first", F.min("set_id").over(same_key)).withColumn("last", F.max("set_id").over(same_key))
        .where("spread > 0 or first <> last").select("key", "set_id", "first"), "lists")
    members = described.where("part is null").select("doc_id", F.col("n").alias("n_shingles"), "set_id", "set_check")
    own = F.when(F.col("n_shingles") > 0, F.col("set_check"))
    if lists.isEmpty():
        grouped = members.withColumn("root", F.col("set_id")).withColumn("own", own)
    else:
        distinct_sets = stored(described.where("part is null").select("set_id", "n", "marks", "text_slot").dropDuplicates(["set_id"]), "distinct-sets")
        groups = _linked(lists, distinct_sets, texts, width, percent).withColumnRenamed("node", "set_id")
        grouped = members.join(groups, "set_id", "left").withColumn("own", F.when(F.col("root").isNull(), own)).withColumn(
            "root", F.coalesce("root", "set_id"))
    least = grouped.where("n_shingles > 0").groupBy("root", "own").agg(F.min("doc_id").alias("component_id"))
    least = least.select(F.col("root").alias("r"), F.col("own").alias("o"), "component_id")
    found = grouped.join(least, (F.col("root") == F.col("r")) & F.col("own").eqNullSafe(F.col("o")), "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
