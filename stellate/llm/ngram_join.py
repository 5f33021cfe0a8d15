"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Similar sets differ in a bounded number of n-grams.  Dealt by hash into two parts
more than that number, they agree in two parts at least.  Sets that agree in a
part, directly or through others, are candidates and meet in one task.

A task stores its sets in a trie, in one order of the n-grams, the most common
ones first, and follows it with all sets at once.  Sets that share a beginning
share the counts of what they have in common with every other set.  A set is
dropped from a subtree when the n-grams left there cannot make it similar enough,
or when it is already linked with everything below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.functions.text import col
from stellate.llm.anchors import MIX, mixed
from stellate.llm.texts import LOWER_VALUES, split_words, text_bytes
from stellate.operators.graph import link_components
from stellate.sources.storage import drop_staged, stage

#: Text that is split into n-grams at once, and n-grams of the sets that meet in one task.
SLICE_BYTES = 1 << 22
TASK_GRAMS = 1 << 23
#: Groups of candidates are dealt out to tasks of about this many sets.
TASK_SETS = 20_000


def gram_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of rows: the first row, the distinct n-grams of all its rows, and where each row's begin."""
    data, bounds = text_bytes(column)
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1, first + 1)
        part = data[bounds[first]:bounds[last]]
        words = split_words(part, bounds[first:last + 1] - bounds[first], LOWER_VALUES)
        n = np.diff(words.bounds)
        count = np.where(n > 0, np.maximum(n - width + 1, 1), 0)
        row = np.repeat(np.arange(last - first), count)
        begin = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(words.bounds[:-1], count)
        padded = np.append(words.hashes, np.zeros(width, np.uint64))
        grams, end = np.zeros(len(row), np.uint64), np.repeat(words.bounds[1:], count)
        for i in range(width):  # a text with fewer words is one n-gram
            grams = mixed(grams * MIX + np.where(begin + i < end, padded[begin + i], np.uint64(i)))
        order = np.lexsort((grams, row))
        grams, row = grams[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
        yield first, grams[new], np.searchsorted(row[new], np.arange(last - first + 1))
        first = last


def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Where classes of set sizes begin, and how many n-grams a set may differ from one of its own or the next class.

    Sets of sizes two classes apart are never similar.
    """
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(100 * starts[-1] // percent + 1)
    largest = np.array(starts[1:]) - 1
    return np.array(starts[:-1]), (100 - percent) * (largest + 100 * largest // percent) // (100 + percent)


def part_keys(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of each set, such that similar but different sets have one in common; and each key's set.

    Empty parts have no key.  Where a set has two or more of them, which is rare, they have one together.
    """
    starts, differing = size_classes(percent)
    n = np.diff(bounds)
    keys, rows = [], []
    for below in (0, 1):  # a set meets its own class and the next one, and the class before it
        level = np.searchsorted(starts, n, "right") - 1 - below
        parts = np.where((n > 0) & (level >= 0), differing[level], 0)
        parts = np.where(parts > 0, parts + 2, 0)
        used = np.repeat(parts > 0, n)
        row = np.repeat(np.arange(len(n)), n)[used]
        first = np.cumsum(parts) - parts
        place = first[row] + (grams[used] % parts[row].astype(np.uint64)).astype(np.int64)
        content = np.zeros(parts.sum(), np.uint64)
        np.add.at(content, place, mixed(grams[used] ^ MIX))
        filled = np.bincount(place, minlength=len(content)) > 0
        row = np.repeat(np.arange(len(n)), parts)
        place = np.arange(len(content)) - first[row]
        sparse = np.flatnonzero(parts - np.bincount(row[filled], minlength=len(n)) > 1)
        content = np.append(mixed(content[filled] + place[filled].astype(np.uint64)), np.zeros(len(sparse), np.uint64))
        row = np.append(row[filled], sparse)
        keys.append(mixed(content ^ (level[row].astype(np.uint64) + np.uint64(1)) * MIX))
        rows.append(row)
    keys, rows = np.concatenate(keys), np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return keys[order], rows[order]


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of another one it is linked with, directly or through others, or its own.

    Sets are linked when their intersection is at least ``percent`` hundredths of their union.
    """
    size = np.array([len(s) for s in sets])
    grams, inverse, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common_first = np.argsort(-holders, kind="stable")
    rank = np.empty(len(grams), np.int64)
    rank[common_first] = np.arange(len(grams))
    ranked = [np.sort(r) for r in np.split(rank[inverse], np.cumsum(size)[:-1])]
    order = sorted(range(len(sets)), key=lambda i: ranked[i].astype(">u4").tobytes())
    paths, size = [ranked[i] for i in order], size[order]
    shared = np.zeros(len(paths) + 1, np.int64)  # leading n-grams in common with the set before
    for i in range(1, len(paths)):
        most = min(size[i - 1], size[i])
        differ = paths[i - 1][:most] != paths[i][:most]
        shared[i] = differ.argmax() if differ.any() else most
    flat = np.concatenate(paths)
    holders = np.repeat(np.arange(len(paths)), size)[np.argsort(flat, kind="stable")]
    held = np.searchsorted(np.sort(flat), np.arange(len(grams) + 1))  # who holds n-gram r: holders[held[r]:held[r + 1]]
    group = np.arange(len(paths))

    def follow(chain: np.ndarray) -> np.ndarray:
        """How many n-grams of ``chain`` each set holds."""
        n = held[chain + 1] - held[chain]
        at = np.arange(n.sum()) + np.repeat(held[chain] - (np.cumsum(n) - n), n)
        return np.bincount(holders[at], minlength=len(paths))

    everyone = np.arange(len(paths))
    stack = [(0, len(paths), 0, everyone, np.zeros(len(paths), np.int64))]
    while stack:
        low, high, depth, alive, overlap = stack.pop()
        below = group[low:high]
        if (below == below[0]).all():
            apart = group[alive] != below[0]
            alive, overlap = alive[apart], overlap[apart]
        if not len(alive):
            continue
        end = size[low] if high - low == 1 else shared[low + 1:high].min()
        if end > depth:
            overlap = overlap + follow(paths[low][depth:end])[alive]
        longest, shortest = size[low:high].max(), size[low:high].min()
        able = (100 * longest - (100 + percent) * (end - overlap) >= percent * size[alive]) & (
            100 * size[alive] >= percent * shortest)
        alive, overlap = alive[able], overlap[able]
        if high - low == 1:
            near = alive[(100 + percent) * overlap >= percent * (size[alive] + size[low])]
            if len(near):
                joined = np.unique(np.append(group[near], group[low]))
                group[np.isin(group, joined)] = joined[0]
            continue
        cuts = [low, *(low + 1 + np.flatnonzero(shared[low + 1:high] == end)), high]
        parts = sorted(zip(cuts, cuts[1:]), key=lambda p: p[0] - p[1])
        stack += [(a, b, end, alive, overlap) for a, b in parts]  # the largest is followed last, which frees the rest
    found = np.empty(len(paths), np.int64)
    found[order] = np.array(order)[group]
    return found


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3,
                      percent: int = 90) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    A document's set has its distinct lower-cased ``width``-word shingles (a
    shorter text is one).  Documents are linked when their sets' intersection
    is at least ``percent`` hundredths of the union; ``component_id`` is the
    smallest id reachable over links.  NULL and blank texts have no shingles and
    are linked with nothing.  Rows with the same id are judged each by its text.
    Rows without an id link others but never name a component.  An empty table
    gives no rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(col(id_column).cast("long").alias("id"), col(text_column).alias("text"))

    def describe(batches):
        for batch in batches:
            size, names, parts = [], [], []
            for _, grams, bounds in gram_sets(batch.column("text"), width):
                n = np.diff(bounds)
                sums = [np.append(np.uint64(0), np.cumsum(mixed(grams ^ np.uint64(seed)))) for seed in (1, 2)]
                name = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], 1)
                size.append(n)
                names += [v.tobytes() if k else None for v, k in zip(name, n)]
                keys, rows = part_keys(grams, bounds, percent)
                ends = np.searchsorted(rows, np.arange(len(n) + 1)).astype(np.int32)
                parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64))))
            yield pa.record_batch([
                batch.column("id"), batch.column("row"), pa.array(np.concatenate(size) if size else [], pa.int64()),
                pa.array(names, pa.binary()),
                pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))], ["id", "row", "n", "name", "parts"])

    row = F.xxhash64("id", "text").alias("row")
    described, described_at = stage(texts.select("id", row, "text").mapInArrow(
        describe, "id long, row long, n long, name binary, parts array<long>"), "gram_sets")
    short = F.xxhash64("name").alias("short")
    parts = described.select(short, F.explode("parts").alias("part")).repartition("part")  # dealt once for both uses
    hubs = parts.groupBy("part").agg(F.min("short").alias("hub"), F.max("short").alias("last")).where("hub < last")
    candidates = link_components(parts.join(hubs, "part").where("short > hub"), "short", "hub")
    sets = described.where("n > 0").groupBy("name").agg(F.min("row").alias("row"), F.first("n").alias("n"))
    sets, sets_at = stage(sets.withColumn("short", short).join(candidates.withColumnRenamed("node", "short"), "short"),
                          "gram_candidates")
    groups = sets.groupBy("label").agg(F.ceil(F.sum("n") / TASK_GRAMS).alias("blocks"))
    tasks = -(-sets.count() // TASK_SETS) or 1
    # A group that is too large for one task is cut into blocks, and each two blocks meet.
    block = F.pmod(F.xxhash64("name"), F.col("blocks"))
    sets = sets.join(groups, "label").select("*", block.alias("own"), F.explode(F.expr(
        "sequence(0L, blocks - 1)")).alias("other")).where("blocks = 1 or own <> other").select(
        "row", "name", "label", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def read(batches):
        for batch in batches:
            for first, grams, bounds in gram_sets(batch.column("text"), width):
                part = batch.select(["name", "label", "low", "high"]).slice(first, len(bounds) - 1)
                yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(
                    pa.array(bounds.astype(np.int32)), pa.array(grams.view(np.int64)))], [*part.schema.names, "grams"])

    def link(table: pa.Table) -> pa.Table:
        names = table["name"].to_pylist()
        keys = list(zip(*(table[c].to_pylist() for c in ("label", "low", "high"))))
        grams = table["grams"].combine_chunks()
        values, offsets = grams.values.to_numpy().view(np.uint64), grams.offsets.to_numpy()
        members: dict[tuple, dict[bytes, int]] = {}
        for i, key in enumerate(keys):
            members.setdefault(key, {})[names[i]] = i  # equal rows may bring a set twice
        u, v = [], []
        for rows in map(list, (m.values() for m in members.values())):
            found = similar_sets([values[offsets[i]:offsets[i + 1]] for i in rows], percent)
            for i, j in enumerate(found.tolist()):
                if i != j:
                    u.append(names[rows[i]])
                    v.append(names[rows[j]])
        return pa.table({"u": pa.array(u, pa.binary()), "v": pa.array(v, pa.binary())})

    met = texts.select(row, "text").join(sets.hint("merge"), "row").mapInArrow(  # the candidates grow with the input
        read, "name binary, label long, low long, high long, grams array<long>")
    links = met.withColumn("task", F.pmod(F.xxhash64("label", "low", "high"), F.lit(tasks))).groupBy("task").applyInArrow(
        link, "u binary, v binary")
    components = link_components(links).withColumnRenamed("node", "name")
    classes = described.where("n > 0").groupBy("name").agg(F.min("id").alias("least")).join(components, "name", "left")
    classes = classes.withColumn("label", F.coalesce("label", "name"))
    least = classes.groupBy("label").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "label").select("name", "component_id")
    result, _ = stage(described.join(named, "name", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id")), "similar_documents")
    for path in (described_at, sets_at):
        drop_staged(spark, path)
    return result


def similarity_report(spark, data_dir: str) -> DataFrame:
    """The group of every document: three-word shingles, a Jaccard similarity of 0.9 or more."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
