"""Near-duplicate documents by an LSH forest over word shingles.

Texts with equal shingle sets form one class, and one text of each class goes on.  It gets one
min-hash key per tree.  Each tree is the list of all keys in sorted order,
where texts with a long common prefix are neighbours: in a crowded region neighbours share a
deep prefix, elsewhere a short one, so the depth adapts by itself and no bucket can grow hot.
Neighbours are candidates; a link is confirmed on the full shingle sets.  A first pass looks at
the next neighbour in one tree only, which joins most copies; later ones look further in other trees, but
only at pairs that are still apart, so a group of any size costs a few comparisons for each of its texts.

A text in a crowd may be linked with a few members only and meet none of them in any tree.  So an
exact search ends the job: it finds every pair of texts of different groups that share one of their
rarest shingles, as any two linked texts must.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import BROADCAST_IDS, read_documents, staged, with_row_key, without
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.shingles import mixed, shingle_sets
from ledgerlake.sources.tables import checked_broadcast

TREES = 28
DEPTH = 5
#: Min-hashes in a key.  Long keys put the most similar texts of a crowd side by side.
KEY_DEPTH = 16
#: Neighbours share at least this many min-hashes.
LEAST_DEPTH = 4
#: For each pass the number of trees, how many places ahead each text looks in them, and the step between
#: the min-hashes that form a key: other steps make other trees from the same signature.
PASSES = ((1, 1, 1), (4, 1, 7), (12, 1, 11), (TREES, 1, 31))
#: The exact search takes shingles last that ``FREQUENT`` texts or more of this share of all texts have.
#: Their counts are kept in a table of fixed size, where some share a place.  The order changes the
#: work of the search, never its result.
COUNTED_SHARE, FREQUENT, PLACES = 0.125, 3, 1 << 20


def _signatures(width: int, trees: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    factors = np.random.default_rng(seed).integers(1, 1 << 63, (trees * DEPTH, 2), dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in shingle_sets(batch.column(1), width):
                sizes = np.array([len(s) for s in sets], np.int64)
                signatures, codes = [b""] * len(sets), [b""] * len(sets)
                full = np.flatnonzero(sizes)
                if len(full):
                    members, starts = np.concatenate(sets), np.append(0, np.cumsum(sizes[full]))[:-1]
                    with np.errstate(over="ignore"):
                        lows = np.stack([np.minimum.reduceat((members * a + b) >> np.uint64(32), starts)
                                         for a, b in factors], axis=1).astype(np.uint16)
                        spread = mixed(members + np.uint64(seed))
                        code = np.stack([np.add.reduceat(spread, starts), np.bitwise_xor.reduceat(spread, starts)], 1)
                    for n, i in enumerate(full):
                        signatures[i], codes[i] = lows[n].tobytes(), code[n].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sets)), pa.array(sizes), pa.array(codes, pa.binary()),
                     pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "code", "signature"])

    return run


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in shingle_sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sets)), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "shingles"])

    return run


def _neighbours(reach: int, percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pairs of near neighbours in rows sorted by tree and key, then the rows at both ends.

    Left out are pairs of one group, and pairs whose sets differ too much in size to be linked.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        columns = ["a", "b", "tree", "key", "group", "size"]
        for batch in batches:
            if not len(batch):
                continue
            first = batch.head(reach) if first is None else pd.concat([first, batch]).head(reach)
            rows, old = (batch, 0) if last is None else (pd.concat([last, batch]), len(last))
            tree, ids, group, size = (rows[name].to_numpy() for name in ("tree", "doc_id", "group", "size"))
            keys = np.frombuffer(b"".join(rows["key"]), np.uint16).reshape(len(rows), -1)[:, :LEAST_DEPTH]
            for step in range(1, reach + 1):
                begin = max(0, old - step)  # pairs within the carried rows are known
                if len(rows) - step > begin:
                    a, b = slice(begin, len(rows) - step), slice(begin + step, len(rows))
                    near = (keys[a] == keys[b]).all(axis=1) & (tree[a] == tree[b]) & (group[a] != group[b])
                    near &= 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
                    yield pd.DataFrame({"a": ids[a][near], "b": ids[b][near]}).reindex(columns=columns)
            last = rows.tail(reach)
        if first is not None:
            for end in (first, last):
                yield end.rename(columns={"doc_id": "a"}).reindex(columns=columns)

    return run


def _alike(least: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Keep pairs whose signatures agree in at least the share ``least`` of their min-hashes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[side]), np.uint16).reshape(len(batch), -1)
                        for side in ("signature_a", "signature_b"))
                yield batch.loc[(a == b).mean(axis=1) >= least, ["a", "b"]]

    return run


def forest_candidates(signed: DataFrame, trees: int, reach: int, step: int, percent: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of documents of different groups that are near neighbours in some tree."""
    schema = "a long, b long, tree int, key binary, group long, size long"
    order = ["tree", "key", "shuffled", "doc_id"]
    shuffled = F.hash("tree", "doc_id")  # equal keys meet other neighbours in every tree
    min_hash = lambda i: F.substring("signature", 2 * (i % (TREES * DEPTH)) + 1, 2)
    keys = F.array(*[F.concat(*[min_hash(t * DEPTH + i * step) for i in range(KEY_DEPTH)]) for t in range(trees)])
    rows = signed.select("doc_id", "group", F.col("n_shingles").alias("size"), F.posexplode(keys).alias("tree", "key")).withColumn("shuffled", shuffled)
    found = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInPandas(_neighbours(reach, percent), schema), "near-forest")
    # Neighbours on both sides of a partition's end meet in one more pass over those few rows.
    ends = (found.where("b IS NULL").select(F.col("a").alias("doc_id"), "tree", "key", "group", "size").distinct()
            .withColumn("shuffled", shuffled).coalesce(1).sortWithinPartitions(*order)
            .mapInPandas(_neighbours(reach, percent), schema))
    return (found.unionAll(ends).where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _rarest(width: int, percent: int, levels: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text's rarest shingles, rarest first: as many as it takes to share one with every linked text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in shingle_sets(batch.column(1), width):
                sizes = np.array([len(s) for s in sets], np.int64)
                members, owner = np.concatenate(sets).view(np.int64), np.repeat(np.arange(len(sets)), sizes)
                order = np.lexsort((members, levels[members & (PLACES - 1)], owner))
                wanted = np.where(sizes > 0, sizes + -percent * sizes // 100 + 1, 0)
                first = np.arange(len(members)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(wanted, sizes)
                rarest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(wanted)), pa.int32()),
                                                  pa.array(members[order][first]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(sets)), pa.array(sizes), rarest],
                                                 ["doc_id", "n_shingles", "rarest"])

    return run


def pairs_apart(texts: DataFrame, grouped: DataFrame, width: int, percent: int, seed: int = 6) -> DataFrame:
    """Every pair ``a`` < ``b`` of texts of different groups that can share ``percent`` of their shingles' union.

    ``grouped`` has ``doc_id``, ``n_shingles`` and ``group``.  With all shingles in one fixed order, the
    first one that two linked texts share lies near the start of both, so only the starts are
    joined.  Shingles found in one group only are left out first, and in the others the texts of the
    largest group are compared with those outside it, never with each other.
    """
    seen = (texts.sample(COUNTED_SHARE, seed).mapInArrow(_sets(width), "doc_id long, shingles array<long>")
            .select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where(F.col("count") >= FREQUENT)
            .groupBy(F.col("shingle").bitwiseAND(PLACES - 1).alias("place")).agg(F.max("count").alias("count")).toPandas())
    levels = np.zeros(PLACES, np.int64)
    levels[seen["place"]] = seen["count"]
    starts = staged(texts.mapInArrow(_rarest(width, percent, levels),
                                     "doc_id long, n_shingles long, rarest array<long>")
                    .join(grouped.select("doc_id", "n_shingles", "group"), ["doc_id", "n_shingles"]), "near-rarest")
    rows = starts.select("doc_id", F.col("n_shingles").alias("size"), "group", F.posexplode("rarest").alias("at", "shingle"))
    mixed_shingles = (rows.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                      .where("low < high").select("shingle"))
    rows = staged(rows.join(mixed_shingles, "shingle"), "near-shared")
    largest = (rows.groupBy("shingle", "group").count().groupBy("shingle")
               .agg(F.max_by("group", F.struct("count", "group")).alias("largest")))
    [outside] = checked_broadcast(staged(rows.join(largest, "shingle").where("group <> largest"), "near-outside"),
                                  max_rows=BROADCAST_IDS)
    return (rows.alias("y").join(outside.alias("x"), F.expr(f"""
                x.shingle = y.shingle AND x.group <> y.group AND (y.group = x.largest OR x.doc_id < y.doc_id)
                AND 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)
                AND {100 + percent} * least(x.size - x.at, y.size - y.at) >= {percent} * (x.size + y.size)"""))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def confirmed_links(texts: DataFrame, signed: DataFrame, candidates: DataFrame, width: int,
                    percent: int, deviations: int = 5) -> tuple[DataFrame, DataFrame]:
    """The candidate pairs that were compared, and those whose full shingle sets share ``percent`` of their union or more.

    Signatures first drop pairs that fall short by more than ``deviations`` standard deviations of their
    estimate; the sets are then built again for the remaining documents only.
    """
    share = percent / 100
    least = share - deviations * (share * (1 - share) / (TREES * DEPTH)) ** 0.5
    side = lambda name: signed.select(F.col("doc_id").alias(name), F.col("signature").alias(f"signature_{name}"))
    pairs = staged(candidates.join(side("a"), "a").join(side("b"), "b").mapInPandas(_alike(least), "a long, b long"),
                   "near-pairs")
    [wanted] = checked_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(),
                                 max_rows=BROADCAST_IDS)
    sets = staged(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(width), "doc_id long, shingles array<long>"),
                  "near-sets").dropDuplicates(["doc_id"])
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"),
                    F.size(F.array_intersect("of_a", "of_b")).cast("long").alias("shared")))
    return pairs, both.where(f"100 * shared >= {percent} * (n_a + n_b - shared)").select("a", "b")


def linked_components(texts: DataFrame, signed: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` and ``component`` for every document of ``signed`` that is linked with another."""
    def with_groups() -> DataFrame:
        return (signed.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .select("doc_id", "n_shingles", "signature", F.coalesce("component", "doc_id").alias("group")))

    components, compared = signed.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component")).limit(0), []
    for trees, reach, step in PASSES:
        candidates = forest_candidates(with_groups(), trees, reach, step, percent)
        for pairs in compared:
            candidates = candidates.join(pairs, ["a", "b"], "left_anti")
        pairs, found = confirmed_links(texts, signed, candidates, width, percent)
        compared.append(pairs)
        found = staged(found, "near-links")
        if not found.isEmpty():
            components = staged(connected_components(found.unionAll(components)), "near-components")
    grouped = with_groups().drop("signature")
    # At eight deviations a linked pair fails the signature test less than once in a billion.
    found = staged(confirmed_links(texts, signed, pairs_apart(texts, grouped, width, percent), width, percent,
                                   deviations=8)[1], "near-links")
    if found.isEmpty():
        return components
    return connected_components(found.unionAll(components.select("node", "component")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                          percent: int = 80, seed: int = 1) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of ``width``-word shingles share ``percent`` of their
    union or more; ``component_id`` is the smallest id reachable over links, and that document is
    kept.  Words are runs of anything but ASCII white space, A-Z lower-cased.  A text with fewer
    than ``width`` words has its whole sequence as one shingle; null texts and texts without words
    have none and are linked with nothing.  Ids are integers; rows that repeat an id share its
    component; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = staged(texts.mapInArrow(_signatures(width, TREES, seed),
                                     "doc_id long, n_shingles long, code binary, signature binary"), "near-signatures")
    classes = staged(signed.where("n_shingles > 0").groupBy("n_shingles", "code").agg(
        F.min("doc_id").alias("class_id"), F.min_by("signature", "doc_id").alias("signature")), "near-classes")
    signed_classes = classes.select(F.col("class_id").alias("doc_id"), "n_shingles", "signature")
    components = linked_components(texts, signed_classes, width, percent).withColumnRenamed("node", "class_id")
    placed = classes.join(components, "class_id", "left").select(
        "n_shingles", "code", F.coalesce("component", "class_id").alias("component_id"))
    return (signed.drop("signature").join(placed, ["n_shingles", "code"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of near-duplicates, with its own columns."""
    rows, key = with_row_key(docs, id_col, text_col)
    groups = staged(near_duplicate_groups(rows, key, text_col, **options), "near-groups")
    return without(rows, groups.where("NOT kept").select("doc_id"), key).select(*docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates by four-word shingles over the whole ``documents`` table."""
    return near_duplicate_groups(read_documents(spark, tables_dir), width=4)
