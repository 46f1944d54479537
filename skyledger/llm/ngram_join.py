"""Join documents whose word n-grams overlap, exactly, and find the groups they form.

The document by n-gram incidence matrix is multiplied with its transpose in blocks:

1. Every text becomes its set of hashed n-grams.  Documents with equal sets form one class, and only classes
   go further.
2. The matrix is dealt out in blocks of columns (n-grams).  A block drops the columns that one class alone
   has: they add nothing to any overlap.
3. The blocks return what is left to the rows (classes).  A class whose own n-grams exceed what the smallest
   allowed similarity leaves free can match nothing and is dropped; most documents end here.
4. Classes that share one of their rarest n-grams, early enough for their sizes, fall into one cluster; no link
   leaves a cluster.  Overlaps are accumulated within blocks of a cluster's rows.  A cluster too large for one
   block first connects its near copies through pivots that all its blocks hold; only the classes left over are
   then compared with the whole cluster.  A block returns links that span its groups, never all its pairs.

N-grams are compared as 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import textbytes
from skyledger.llm.components import connected, join_by_key
from skyledger.llm.work import WorkTables

#: Counters for finding very common n-grams, and the parts in which tasks report them.
COUNTERS, PARTS = 1 << 20, 16
#: Tasks whose counters are added up at once.
ADDED = 128
#: Matrix entries in a block of columns, about.
BLOCK_ENTRIES = 2_000_000
#: Classes compared in one block, and the pivots that the blocks of a large cluster have in common.
BLOCK_ROWS, PIVOTS = 1000, 32
#: Classes that a task remembers so as to send each only once.
REMEMBERED = 400_000


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Each text's sorted distinct n-grams, with its batch and row."""
    for batch in batches:
        for first, end, data, bounds in textbytes.blocks(batch.column("text")):
            block = textbytes.Block(data, bounds)
            starts, ends, at = block.words()
            hashes = block.hashes(starts, ends)
            grams = textbytes.runs(hashes, words)
            for row in range(end - first):
                a, b = at[row], at[row + 1]
                if b - a >= words:
                    grown = np.sort(grams[a:b - words + 1])
                    yield batch, first + row, grown[np.concatenate(([True], grown[1:] != grown[:-1]))]
                elif b > a:
                    yield batch, first + row, textbytes.runs(hashes[a:b], int(b - a)) ^ np.uint64(b - a)
                else:
                    yield batch, first + row, hashes[:0]


def _class_of(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe(words: int):
    """One row per document (its class and set size), then the task's n-gram counters, with its number as ``n``."""

    def run(batches):
        counts, seen, waiting, held = np.zeros(COUNTERS, dtype=np.int64), set(), [], 0
        batch, sizes, classes = None, [], []

        def count() -> None:
            nonlocal held
            if waiting:
                spots = np.concatenate(waiting) & np.uint64(COUNTERS - 1)
                counts[:] += np.bincount(spots.astype(np.int64), minlength=COUNTERS)
                waiting.clear()
                held = 0

        def described():
            return pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                 pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())],
                names=["id", "n", "class", "part", "counts"])

        for own, _, grams in _sets(batches, words):
            if own is not batch:
                if batch is not None:
                    yield described()
                batch, sizes, classes = own, [], []
            key = _class_of(grams)
            sizes.append(len(grams))
            classes.append(key)
            if key not in seen and len(grams):
                if len(seen) >= REMEMBERED:
                    seen.clear()
                seen.add(key)
                waiting.append(grams)
                held += len(grams)
                if held >= COUNTERS:
                    count()
        if batch is not None:
            yield described()
        count()
        if counts.any():
            parts = np.minimum(counts, 65535).astype(np.uint16).reshape(PARTS, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(PARTS, batch.schema.field("id").type), pa.array([TaskContext.get().partitionId()] * PARTS, pa.int64()),
                 pa.nulls(PARTS, pa.int64()), pa.array(range(PARTS), pa.int32()),
                 pa.array([x.tobytes() for x in parts], pa.binary())],
                names=["id", "n", "class", "part", "counts"])

    return run


def _total(counts: pd.Series, kind: type) -> np.ndarray:
    total = np.zeros(COUNTERS // PARTS, dtype=np.int64)
    for x in counts:
        total += np.frombuffer(x, dtype=kind)
    return total


def _added(kind: type):
    """Counters of one part, summed over some tasks."""

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [key[0]], "n": [key[1]], "counts": [_total(pdf["counts"], kind).tobytes()]})

    return run


def _common(least: float, kind: type):
    """Counters of one part, summed over all tasks: those of very common n-grams."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        total = _total(pdf["counts"], kind)
        spots = np.flatnonzero(total >= max(least, 4 * total.mean()))
        return pd.DataFrame({"spot": spots + int(pdf["part"].iloc[0]) * len(total), "total": total[spots]})

    return run


def _common_spots(counters: DataFrame, least: float) -> pd.DataFrame:
    """Counters (part, n, counts) of very common n-grams, at most a quarter of all.  Sums are taken over a limited
    number of tasks at a time, until few enough are left for one last sum."""
    kind, left = np.uint16, counters.agg(F.max("n")).first()[0] or 0
    while left >= ADDED:
        left //= ADDED
        groups = counters.groupBy("part", F.pmod("n", F.lit(left + 1)).alias("n"))
        counters, kind = groups.applyInPandas(_added(kind), "part int, n long, counts binary"), np.int64
    return counters.groupBy("part").applyInPandas(_common(least, kind), "spot long, total long").toPandas().sort_values("spot")


def _chunks(block: np.ndarray, row: np.ndarray, classes: np.ndarray, sizes: np.ndarray, **columns: np.ndarray):
    """Pack matrix entries into one record per block.  Entries of a class follow each other in ``row``."""
    order = np.argsort(block, kind="stable")
    block, row = block[order], row[order]
    columns = {k: v[order] for k, v in columns.items()}
    cuts = np.concatenate(([0], np.flatnonzero(block[1:] != block[:-1]) + 1, [len(block)]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        rows = row[a:b]
        heads = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        yield {"block": int(block[a]), "classes": classes[rows[heads]].tobytes(), "sizes": sizes[rows[heads]].tobytes(),
               "lengths": np.diff(np.append(heads, b - a)).astype(np.int32).tobytes(),
               **{k: v[a:b].tobytes() for k, v in columns.items()}}


_CHUNK = pa.schema([("block", pa.int32()), ("common", pa.bool_()), ("classes", pa.binary()), ("sizes", pa.binary()),
                    ("lengths", pa.binary()), ("grams", pa.binary()), ("holders", pa.binary())])
_CHUNK_SQL = ("block int, common boolean, classes binary, sizes binary, lengths binary, grams binary, "
              "holders binary")


def _columns(words: int, n_blocks: int, spots: np.ndarray, totals: np.ndarray):
    """Deal the matrix out by blocks of columns.  A very common column would overfill its block; its number of
    holders is known already, so its entries go to blocks chosen by their class instead."""

    def run(batches):
        is_common = np.zeros(COUNTERS, dtype=bool)
        is_common[spots] = True
        seen, sets, keys, held = set(), [], [], 0

        def dealt():
            grams, sizes = np.concatenate(sets), np.array([len(x) for x in sets], dtype=np.int32)
            row, classes = np.repeat(np.arange(len(sets)), sizes), np.array(keys, dtype=np.int64)
            spot = (grams & np.uint64(COUNTERS - 1)).astype(np.int64)
            common = is_common[spot]
            holders = np.zeros(len(grams), dtype=np.int64)
            holders[common] = totals[np.searchsorted(spots, spot[common])]
            for flag in (False, True):
                k = common == flag
                if k.any():
                    by = classes[row[k]].astype(np.uint64) if flag else grams[k] >> np.uint64(20)
                    block = (by % np.uint64(n_blocks)).astype(np.int32)
                    extra = {"holders": holders[k]} if flag else {}
                    found = [{"common": flag, "holders": None} | x
                             for x in _chunks(block, row[k], classes, sizes, grams=grams[k], **extra)]
                    yield pa.RecordBatch.from_pylist(found, schema=_CHUNK)

        for _, _, grams in _sets(batches, words):
            if not len(grams) or (key := _class_of(grams)) in seen:
                continue
            if len(seen) >= REMEMBERED:
                seen.clear()
            seen.add(key)
            sets.append(grams)
            keys.append(key)
            held += len(grams)
            if held >= BLOCK_ENTRIES // 2:
                yield from dealt()
                sets, keys, held = [], [], 0
        if sets:
            yield from dealt()

    return run


def _read(values, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, dtype=kind) for x in values]) if len(values) else np.zeros(0, kind)


def _shared(n_blocks: int):
    """Within a block of columns, keep those that several classes have, and return them to the classes."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for flag in (False, True):
            part = pdf[pdf["common"] == flag]
            if part.empty:
                continue
            classes, sizes = _read(part["classes"], np.int64), _read(part["sizes"], np.int32)
            lengths, grams = _read(part["lengths"], np.int32), _read(part["grams"], np.uint64)
            # Several tasks may have sent the same class.
            once = np.zeros(len(classes), dtype=bool)
            once[np.unique(classes, return_index=True)[1]] = True
            keep = np.repeat(once, lengths)
            row = np.repeat(np.arange(len(classes)), lengths)[keep]
            grams = grams[keep]
            if flag:
                holders = _read(part["holders"], np.int64)[keep]
            else:
                order = np.argsort(grams)
                ranked = grams[order]
                heads = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
                runs = np.diff(np.append(heads, len(ranked)))
                holders = np.empty(len(grams), dtype=np.int64)
                holders[order] = np.repeat(runs, runs)
                several = holders > 1
                row, grams, holders = row[several], grams[several], holders[several]
            if len(row):
                # By class, so that a class's entries follow each other.
                block = (classes[row].astype(np.uint64) % np.uint64(n_blocks)).astype(np.int32)
                out += [{"common": flag} | x for x in _chunks(block, row, classes, sizes, grams=grams, holders=holders)]
        return pd.DataFrame(out, columns=_CHUNK.names)

    return run


def _candidates(percent: int):
    """Within a block of rows, keep the classes that can still match another: their shared n-grams, rarest first."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lengths = _read(pdf["lengths"], np.int32)
        owner = np.repeat(_read(pdf["classes"], np.int64), lengths)
        size = np.repeat(_read(pdf["sizes"], np.int32), lengths).astype(np.int64)
        grams, holders = _read(pdf["grams"], np.uint64), _read(pdf["holders"], np.int64)
        order = np.lexsort((grams, holders, owner))
        owner, size, grams = owner[order], size[order], grams[order]
        heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        ends = np.append(heads[1:], len(owner))
        n = size[heads]
        # A match holds at least percent of either set.
        keep = 100 * (ends - heads) >= percent * n
        return pd.DataFrame({"class": owner[heads][keep], "n": n[keep],
                             "grams": [grams[a:b].view(np.int64) for a, b in zip(heads[keep], ends[keep])]})

    return run


def _overlaps(grams: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each pair of sets shares: the product of their incidence matrix with its transpose.

    Columns that many sets have are multiplied as dense blocks; the others add their few pairs directly.
    """
    d = len(grams)
    row = np.repeat(np.arange(d), [len(x) for x in grams])
    _, column, holders = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    row, column, held = row[order], column[order], holders[column[order]]
    overlap = np.zeros(d * d, dtype=np.float32)
    for c in np.unique(holders[(holders > 1) & (holders <= 32)]):
        rows = row[held == c].reshape(-1, c)
        for part in np.array_split(rows, 1 + len(rows) * c * c // 2_000_000):
            overlap += np.bincount((part[:, :, None] * d + part[:, None, :]).ravel(), minlength=d * d)
    overlap = overlap.reshape(d, d)
    row, column = row[held > 32], column[held > 32]
    if len(row):
        column = np.unique(column, return_inverse=True)[1]
        for start in range(0, int(column.max()) + 1, 2048):
            inside = (column >= start) & (column < start + 2048)
            dense = np.zeros((d, 2048), dtype=np.float32)
            dense[row[inside], column[inside] - start] = 1
            overlap += dense @ dense.T
    return overlap


def _spanning(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what a matrix of links connects, one for each node but the first of its group."""
    free = np.ones(len(linked), dtype=bool)
    for start in np.flatnonzero(linked.any(axis=1)):
        if not free[start]:
            continue
        free[start] = False
        reached = [start]
        while reached:
            found = np.flatnonzero(linked[reached.pop()] & free)
            free[found] = False
            reached += found.tolist()
            yield from ((start, x) for x in found)


def _matches(percent: int):
    """Within a block, the links of each cluster; sets of its core are connected already."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, part in pdf.groupby("cluster", sort=False):
            if len(part) > 1:
                n, core, classes = (part[c].to_numpy() for c in ("n", "core", "class"))
                linked = (100 + percent) * _overlaps(list(part["grams"])) >= percent * (n[:, None] + n)
                linked &= ~(core[:, None] & core)
                np.fill_diagonal(linked, False)
                links += [(classes[a], classes[b]) for a, b in _spanning(linked)]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return run


def _groups(sets: DataFrame, percent: int, work: WorkTables) -> DataFrame:
    """Connect the classes that match: node, root (only of classes that match another)."""
    # Two sets that match share an n-gram within the first places that their sizes leave free.  Places count
    # from the rarest n-gram; those that no other class has come first.
    postings = (sets.select("class", "n", F.size("grams").alias("m"), F.posexplode("grams").alias("i", "gram"))
                .filter(100 * (F.col("m") - F.col("i")) >= percent * F.col("n")).select("gram", "class"))
    lowest = postings.groupBy("gram").agg(F.min("class").alias("b"), F.count("*").alias("c")).filter("c > 1")
    clusters = connected(postings.join(lowest, "gram").select(F.col("class").alias("a"), "b"), work)
    clusters = clusters.union(clusters.select(F.col("root").alias("node"), "root").distinct())
    sizes = clusters.groupBy("root").agg(F.count("*").alias("size"))
    rows = work.save(join_by_key(clusters, sizes, "root", "size", clusters.count()).select(F.col("node").alias("class"), F.col("root").alias("cluster"), "size")
                     .join(sets, "class"), "clusters")
    n_rows = rows.count()
    # Small clusters share blocks.  Each block of a large one also gets the cluster's pivots, which connect the
    # blocks' near copies with each other.
    cuts = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    spot = F.xxhash64("class")
    blocks = F.when(F.col("size") <= BLOCK_ROWS, F.array(F.lit(-1)))
    blocks = blocks.when(F.pmod(spot, "size") < PIVOTS, F.sequence(F.lit(0), cuts - 1))
    blocks = blocks.otherwise(F.array(F.pmod(spot, cuts).cast("int")))
    first = (rows.withColumn("block", F.explode(blocks))
             .withColumn("task", F.when(F.col("block") < 0, F.pmod(F.xxhash64("cluster"), F.lit(1 + n_rows // BLOCK_ROWS)))
                         .otherwise(F.xxhash64("cluster", "block")))
             .withColumn("core", F.lit(False)))
    shape = "task", "cluster", "class", "n", "grams", "core"
    links = work.save(first.select(*shape).groupBy("task").applyInPandas(_matches(percent), "a long, b long"), "links")
    roots = connected(links, work)
    large = rows.filter(F.col("size") > BLOCK_ROWS)
    if large.isEmpty():
        work.drop(rows, links)
        return roots
    # What a large cluster's largest group has not taken in is compared with all of the cluster.
    large = large.join(roots, F.col("class") == F.col("node"), "left").withColumn("root", F.coalesce("root", "class"))
    parts = large.groupBy("cluster", "root").agg(F.count("*").alias("c"))
    parts = (parts.groupBy("cluster").agg(F.max_by("root", F.struct("c", "root")).alias("largest"), F.max("c").alias("c"),
                                          F.sum("c").alias("all"))
             .filter("all > c")
             .select("cluster", "largest", "all", F.ceil((F.col("all") - F.col("c")) / BLOCK_ROWS).cast("int").alias("rest_cuts"),
                     F.ceil(F.col("c") / BLOCK_ROWS).cast("int").alias("core_cuts")))
    own = F.when(F.col("core"), F.pmod(spot, "core_cuts")).otherwise(F.pmod(spot, "rest_cuts")).cast("int")
    pair = F.when(F.col("core"), F.transform(F.sequence(F.lit(0), F.col("rest_cuts") - 1),
                                             lambda i: F.struct(i.alias("i"), (F.col("rest_cuts") + F.col("own")).alias("j"))))
    pair = pair.otherwise(F.transform(F.sequence(F.lit(0), F.col("rest_cuts") + F.col("core_cuts") - 1),
                                      lambda j: F.struct(F.least("own", j).alias("i"), F.greatest("own", j).alias("j"))))
    second = (join_by_key(large, parts, "cluster", "all", n_rows).withColumn("core", F.col("root") == F.col("largest")).withColumn("own", own)
              .withColumn("pair", F.explode(pair)).withColumn("task", F.xxhash64("cluster", "pair")))
    more = second.select(*shape).groupBy("task").applyInPandas(_matches(percent), "a long, b long")
    merged = connected(links.union(more), work)
    work.drop(rows, links, roots)
    return merged


def similar_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                   percent: int = 80) -> DataFrame:
    """Group documents that are linked by the Jaccard similarity of their word n-grams.

    Words are runs without ASCII white space, with A-Z as a-z; a shorter text counts as one n-gram, and an empty
    or null one has none and matches nothing.  Two documents link when their shared n-grams are at least
    ``percent`` hundredths of all their n-grams.

    Returns a row for each input row: the id, ``n_shingles``, and ``component_id``, the smallest id that links
    lead to.  Repeated rows give repeated results; rows without an id group like others, and a group of only
    such rows has a null component_id.  The id must be a whole number.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "ngram-join")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    described = work.save(
        texts.mapInArrow(_describe(words), "id long, n long, class long, part int, counts binary"), "documents")
    members = described.filter("part is null").select("id", "n", "class")
    n_docs, entries = members.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    common = _common_spots(described.filter("part is not null").select("part", "n", "counts"), max(256, n_docs / 500))
    spots, totals = common["spot"].to_numpy(np.int64), common["total"].to_numpy(np.int64)
    n_blocks = max(8, -(-entries // BLOCK_ENTRIES))
    sets = work.save(
        texts.select("text").mapInArrow(_columns(words, n_blocks, spots, totals), _CHUNK_SQL)
        .groupBy("block").applyInPandas(_shared(n_blocks), _CHUNK_SQL)
        .groupBy("block").applyInPandas(_candidates(percent), "class long, n long, grams array<long>"), "sets")
    roots = _groups(sets, percent, work)
    # The many copies of one class are combined before classes meet.
    classes = members.filter("n > 0").groupBy("class").agg(F.min("id").alias("lowest"), F.count("*").alias("copies"))
    roots = roots.union(roots.select("root", "root").distinct()).toDF("class", "root")
    linked = work.save(classes.join(roots, "class").select("class", "lowest", "root"), "linked")
    lowest = linked.groupBy("root").agg(F.min("lowest").alias("component_id"), F.count("*").alias("size"))
    components = join_by_key(linked.select("class", "root"), lowest, "root", "size", linked.count()).select("class", "component_id")
    labels = classes.join(components, "class", "left").select("class", "copies", F.coalesce("component_id", "lowest").alias("component_id"))
    grouped = join_by_key(members.filter("n > 0"), work.save(labels, "labels"), "class", "copies", n_docs).select("id", "n", "component_id")
    alone = members.filter("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return grouped.union(alone).select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")
