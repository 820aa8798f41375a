"""Jaccard join of word shingles with PartEnum signatures.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  Such sets of sizes s <= t differ in at most
(s + t) / 7 shingles.  Sets are grouped in size bands.  In a band the shingle
domain is cut into partitions; a difference spoils at most one of them, so two
linked sets agree in all but a few.  Each set orders its non-empty partitions
by a global order and enumerates subsets of the first k + j, where k is the most
differences that it can have and j the subset size: linked sets then share at least
one subset, whose hash is the signature.

Passages that many documents hold would make unrelated sets share signatures.
Therefore partitions are first filled with rare shingles only; a set with too
few of those also enumerates partitions of all its shingles.  Shingles are
counted over all documents, those that a batch holds once or a few times aside.
Which ones count as common steers the work, not the result: linked sets share a
signature for any choice (see ``signatures``).

Equal sets are one node.  Signatures travel in packed slices of bounded size,
in which each batch names a signature once, by its smallest node; the batch's
other nodes hang on that one and are dealt out evenly, so that a group of exact
or near copies never gathers in one task.  A signature travels as 32 bits beside
its slice; where two fall together, the sets are compared once more than needed.  All nodes of a signature are compared with its smallest
one by their real sets; where several components meet in a signature after
that, the pairs between them are compared too.  Sizes and sketches rule most pairs
out first.  For the others texts travel, only those in such a pair, since a text is
smaller than the hashes of its shingles.

Null and empty texts and texts without words have no shingles and link with
nothing; a text of fewer than five words is one shingle.  Shingles and sets are
told apart by 64-bit hashes.  An empty table gives an empty result; columns other
than doc_id and text are not read by ``near_duplicates``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from barlake.llm import tables
from barlake.llm.components import components
from barlake.llm.words import U64, WHITE_SPACE, Words, mixed, windows

SHINGLE = 5
PERCENT = 75
COMMON_SHARE = 2_000
MOST_COMMON = 200_000
BLOCK_NODES, CROSSING_ROWS = 2_000, 50_000
PENDING_PAIRS = 200_000
SLICE_ROWS = 400_000
"""Signatures that a task holds at once: about 10 MB, and a few times that while
they are sorted."""


def shingles(words: Words, text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    found = np.sort(windows(words.hashes((text or "").encode("utf-8", "replace")), SHINGLE))
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found


def set_hash(features: np.ndarray) -> int:
    """One signed 64-bit hash of a set."""
    total = mixed(np.array([len(features)], U64) + mixed(features).sum(dtype=U64))
    return int(total.view(np.int64)[0])


def _without(features: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common) or not len(features):
        return features
    at = np.minimum(np.searchsorted(common, features), len(common) - 1)
    return features[common[at] != features]


def _subsets(features: np.ndarray, parts: int, differences: int, size: int, seed: int) -> tuple[np.ndarray, bool]:
    """Hashes of the enumerated partition subsets, and whether the set has
    enough non-empty partitions to share one with every linked set."""
    place = ((features >> U64(20)) % U64(parts)).astype(np.int64)
    count = np.bincount(place, minlength=parts)
    content = np.zeros(parts, U64)
    np.add.at(content, place, features)
    used = np.flatnonzero(count)
    content = mixed(content[used] + (used + seed * 1_000_003).astype(U64) * U64(0x9E3779B97F4A7C15))
    first = np.lexsort((content, -count[used]))[: differences + size]
    content = content[first]
    if size == 2:
        pairs = np.array(list(combinations(range(len(content)), 2)), dtype=int).reshape(-1, 2)
        content = mixed(content[pairs[:, 0]] + content[pairs[:, 1]])
    return content, len(used) >= differences + size


def signatures(features: np.ndarray, common: np.ndarray) -> np.ndarray:
    """PartEnum signatures of one set.

    A pair belongs to the band of its smaller set, so a set near the lower end
    of its band also signs in the band below.  In each band it goes through
    levels (rare shingles, then all; pairs of partitions in small sets, then
    single ones) until one suffices.  Of two linked sets, the one that stops
    first shares a signature at that level with the other, which went through
    it as well.
    """
    n = len(features)
    if not n:
        return np.empty(0, U64)
    band, out, rare = n.bit_length() - 1, [], _without(features, common)
    roles = [(band, n // 3)]
    if band and -(-n * PERCENT // 100) < 1 << band:
        roles.append((band - 1, 2 * n // 7))
    for band, differences in roles:
        parts, enough = max(32, 1 << band), False
        levels = [(rare, 2), (features, 2), (features, 1)] if band <= 3 else [(rare, 1), (features, 1)]
        for level, (chosen, size) in enumerate(levels):
            found, enough = _subsets(chosen, parts, differences, size, 8 * band + level)
            out.append(found)
            if enough:
                break
        if not enough:
            out.append(mixed(np.array([band], U64)))
    return np.concatenate(out)


def _sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, node, sketch) per document; the node is the hash of the set.

    Further rows hold a ``shingle`` that several documents of a batch have, and
    their number as ``n_shingles``."""
    kind, names = docs.schema["doc_id"].dataType.simpleString(), ["doc_id", "n_shingles", "node", "sketch", "shingle"]

    def measure(batches):
        words = Words(WHITE_SPACE)
        for batch in batches:
            sets = [shingles(words, text.as_py()) for text in batch.column("text")]
            ids, n = batch.column("doc_id"), len(sets)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([set_hash(s) for s in sets], pa.int64()),
                 pa.array([_parity(s).tobytes() for s in sets], pa.binary()), pa.nulls(n, pa.int64())], names=names)
            every = np.concatenate([*sets, np.empty(0, U64)])
            every.sort()
            least = 1 + n // 4_000
            often, count = np.unique(every[least:][every[least:] == every[:-least]], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(often), ids.type), pa.array(count + least), pa.nulls(len(often), pa.int64()),
                 pa.nulls(len(often), pa.binary()), pa.array(often.view(np.int64))], names=names)

    return docs.mapInArrow(measure, f"doc_id {kind}, n_shingles long, node long, sketch binary, shingle long")


def _common_shingles(counted: DataFrame, rows: int) -> np.ndarray:
    """Shingles of at least one document in COMMON_SHARE, and of five, the most
    common ones first and at most MOST_COMMON."""
    often = (counted.groupBy("shingle").agg(F.sum("n_shingles").alias("count")).where(F.col("count") >= max(5, rows // COMMON_SHARE))
             .orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).collect())
    return np.sort(np.array([r.shingle for r in often], dtype=np.int64).view(U64))


def _packed(signature, lead, node, slices: int):
    """Rows of (slice, arrays as bytes): leads cut by signature, so that those of
    all batches meet, and nodes that have a smaller lead dealt out evenly.

    Rows of leads alone, by far the most, leave out what their slice and node say."""
    home = (signature >> U64(3)) % U64(slices)
    name = home << U64(32) | signature >> U64(32)
    where = np.where(lead == node, home, (mixed(signature + node.view(U64)) >> U64(3)) % U64(slices))
    order = np.argsort(where, kind="stable")
    edges = np.searchsorted(where[order], np.arange(slices + 1))
    rows = []
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        i = order[a:b]
        if b > a and (lead[i] == node[i]).all():
            rows.append((k, name[i].astype(np.uint32).tobytes(), b"", node[i].tobytes()))
        elif b > a:
            rows.append((k, name[i].tobytes(), lead[i].tobytes(), node[i].tobytes()))
    kinds = {"slice": pa.int32(), "signature": pa.binary(), "lead": pa.binary(), "node": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], kind) for c, kind in enumerate(kinds.values())], names=list(kinds))


def _stars(signature, node):
    """Sorted by signature and node without repeats, and each one's smallest
    node."""
    order = np.lexsort((node, signature))
    signature, node = signature[order], node[order]
    fresh = np.ones(len(node), bool)
    fresh[1:] = (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])
    signature, node = signature[fresh], node[fresh]
    first = np.ones(len(node), bool)
    first[1:] = signature[1:] != signature[:-1]
    return signature, node, node[np.flatnonzero(first)][np.cumsum(first) - 1], first


def _shared_signatures(docs: DataFrame, common: np.ndarray, slices: int) -> DataFrame:
    """(signature, lead, node) for each node that shares a signature with a
    smaller node, the lead."""

    def packed_stars(nodes, found):
        repeated = np.repeat(np.array(nodes, np.int64), [len(f) for f in found])
        signature, node, lead, first = _stars(np.concatenate(found), repeated)
        yield _packed(signature[first], lead[first], node[first], slices)
        if not first.all():
            yield _packed(signature[~first], lead[~first], node[~first], slices)

    def sign(batches):
        words = Words(WHITE_SPACE)
        for batch in batches:
            seen, nodes, found, held = set(), [], [], 0
            for text in batch.column("text"):
                features = shingles(words, text.as_py())
                node = set_hash(features)
                if len(features) and node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    found.append(signatures(features, common))
                    held += len(found[-1])
                if held >= SLICE_ROWS:
                    yield from packed_stars(nodes, found)
                    nodes, found, held = [], [], 0
            if found:
                yield from packed_stars(nodes, found)

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        leads = group["lead"].map(len) == 0
        read = lambda rows, name, kind: np.frombuffer(b"".join(group.loc[rows, name]), kind)
        home = U64(group["slice"].iloc[0]) << U64(32)
        signature = np.concatenate([home | read(leads, "signature", np.uint32).astype(U64), read(~leads, "signature", U64)])
        own = read(leads, "node", np.int64)
        lead, node = np.concatenate([own, read(~leads, "lead", np.int64)]), np.concatenate([own, read(~leads, "node", np.int64)])
        local = lead != node
        joined, member, smallest, first = _stars(signature[~local], node[~local])
        parts = [(joined[~first], smallest[~first], member[~first]), (signature[local], lead[local], node[local])]
        signature, lead, node = (np.concatenate([p[i] for p in parts]) for i in range(3))
        return pd.DataFrame({"signature": signature.view(np.int64), "lead": lead, "node": node})

    packed = docs.select("text").mapInArrow(sign, "slice int, signature binary, lead binary, node binary")
    return packed.groupBy("slice").applyInPandas(meet, "signature long, lead long, node long")


@F.pandas_udf(BooleanType())
def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether the sets of two texts reach the similarity."""
    words, out, last, x = Words(WHITE_SPACE), [], None, None
    for first, second in zip(a, b):
        if first != last:
            last, x = first, shingles(words, first)
        y = shingles(words, second)
        small, large = (x, y) if len(x) <= len(y) else (y, x)
        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
        shared = int((large[at] == small).sum())
        out.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
    return pd.Series(out, dtype=bool)


@F.pandas_udf(BooleanType())
def _near(a: pd.Series, b: pd.Series, total: pd.Series) -> pd.Series:
    """Whether sketches of sets with ``total`` shingles leave a link open."""
    x, y = (np.frombuffer(b"".join(s), U64).reshape(len(s), -1) for s in (a, b))
    return pd.Series(7 * np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64) <= total.to_numpy())


def _possible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) that sizes and sketches do not rule out, with a document of
    each node."""
    a, b = (nodes.select(F.col("node").alias(c), F.col("doc_id").alias(f"{c}_doc"), F.col("sketch").alias(f"_{c}"), F.col("n_shingles").alias(n))
            for c, n in (("a", "_n"), ("b", "_m")))
    near = F.least("_n", "_m") * 100 >= F.greatest("_n", "_m") * PERCENT
    return pairs.join(a, "a").join(b, "b").where(near).where(_near("_a", "_b", F.col("_n") + F.col("_m"))).select("a", "a_doc", "b", "b_doc")


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``nodes`` that really link."""
    possible = tables.stored(_possible(pairs, nodes), "possible")
    wanted = possible.select(F.col("a_doc").alias("doc_id")).union(possible.select("b_doc")).distinct()
    texts = tables.stored(_with_node(tables.likely(docs, wanted, ["doc_id"])), "texts")
    a, b = (texts.select(F.col("node").alias(c), F.col("doc_id").alias(f"{c}_doc"), F.col("text").alias(f"_{c}")) for c in "ab")
    return possible.join(b, ["b", "b_doc"]).join(a, ["a", "a_doc"]).where(_linked("_a", "_b")).select("a", "b")


def _parity(features: np.ndarray) -> np.ndarray:
    """1,024 bits, each the parity of the shingles that fall on it."""
    ones = np.bincount(((features >> U64(40)) % U64(1024)).astype(np.int64), minlength=1024) & 1
    return np.packbits(ones.astype(np.uint8))


def _with_node(docs: DataFrame) -> DataFrame:
    """(doc_id, text, node) of the documents."""

    def name(batches):
        words = Words(WHITE_SPACE)
        for batch in batches:
            nodes = [set_hash(shingles(words, text.as_py())) for text in batch.column("text")]
            yield batch.append_column("node", pa.array(nodes, pa.int64()))

    return docs.mapInArrow(name, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, node long")


def _unsettled(shared: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """(signature, size, node, group, n, sketch) of the signatures in which
    several groups meet and some pairs have not been compared."""
    of = lambda df, name: (df.join(groups.toDF(name, "_group"), name, "left")
                           .withColumn(f"{name}_group", F.coalesce("_group", name)).drop("_group"))
    rows = of(of(shared, "lead"), "node")
    open_ones = (rows.groupBy("signature").agg((F.count("*") + 1).alias("size"), F.max(F.col("lead_group") != F.col("node_group")).alias("meet"))
                 .where("meet and size > 2").select("signature", "size"))
    rows = rows.join(open_ones, "signature")
    members = rows.select("signature", "size", "node", F.col("node_group").alias("group")).union(
        rows.select("signature", "size", "lead", "lead_group")).distinct()
    return members.join(nodes.select("node", F.col("n_shingles").cast("int").alias("n"), "sketch"), "node")


def _crossing(unsettled: DataFrame, closest: bool) -> DataFrame:
    """Pairs (a, b) of different groups in one signature that may link.

    Sketches rule pairs out: they differ in no more bits than the sets differ
    in shingles.  A signature's nodes are dealt into blocks, and two blocks at a
    time are compared, so that a task holds a bounded number of nodes.  With
    ``closest``, each node of a pair of blocks keeps only its nearest partner.
    """
    blocks = F.ceil(F.col("size") / BLOCK_NODES).cast("int")
    slices = (unsettled.agg(F.sum(blocks)).first()[0] or 0) // CROSSING_ROWS + 1
    dealt = unsettled.withColumn("_block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumn("i", F.least("_block", "_other")).withColumn("j", F.greatest("_block", "_other"))
    dealt = dealt.withColumn("slice", F.pmod(F.xxhash64("signature", "i", "j"), F.lit(slices)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, waiting = [np.empty((0, 2), np.int64)], 0
        rows = pd.concat(batches).sort_values(["signature", "i", "j"], ignore_index=True)
        columns = {c: rows[c].to_numpy() for c in ("signature", "i", "j", "node", "group", "n")}
        sketches = np.frombuffer(b"".join(rows["sketch"]), U64).reshape(len(rows), -1)
        new = np.ones(len(rows) + 1, bool)
        new[1:-1] = np.any([columns[c][1:] != columns[c][:-1] for c in ("signature", "i", "j")], axis=0)
        starts = np.flatnonzero(new)
        for start, end in zip(starts[:-1], starts[1:]):
            node, group, n = (columns[c][start:end] for c in ("node", "group", "n"))
            if (group == group[0]).all():
                continue
            bits = sketches[start:end]
            for k in range(len(node) - 1):
                far = np.bitwise_count(bits[k + 1 :] ^ bits[k]).sum(axis=1, dtype=np.int64)
                total, least = n[k + 1 :] + n[k], np.minimum(n[k + 1 :], n[k])
                fits = (group[k + 1 :] != group[k]) & (7 * far <= total) & (100 * least >= PERCENT * (total - least))
                others = np.flatnonzero(fits)
                if closest and len(others):
                    others = others[[np.argmin(far[others])]]
                if len(others):
                    partners = node[k + 1 :][others]
                    found.append(np.stack([np.minimum(partners, node[k]), np.maximum(partners, node[k])], axis=1))
                    waiting += len(partners)
                if waiting > PENDING_PAIRS:
                    found = [np.unique(np.concatenate(found), axis=0)]
                    waiting = len(found[0])
                    # where mostly new pairs wait, they leave, so that a task holds a bounded number
                    if waiting > PENDING_PAIRS // 2:
                        yield pd.DataFrame(found[0], columns=["a", "b"])
                        found, waiting = [np.empty((0, 2), np.int64)], 0
        yield pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    return (dealt.select("slice", "signature", "i", "j", "node", "group", "n", "sketch").groupBy("slice")
            .applyInPandas(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``; the
    component_id is the smallest doc_id that links reach.

    Rows without a doc_id stand alone.
    """
    docs = docs.select("doc_id", "text")
    measured = tables.stored(_sets(docs), "shingle-sets")
    sets = measured.where("shingle is null").drop("shingle")
    nodes = sets.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    rows, total = sets.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    common = _common_shingles(measured.where("shingle is not null"), rows)
    shared = tables.stored(
        _shared_signatures(docs.where("doc_id is not null"), common, int(total * 0.5) // SLICE_ROWS + 1), "signatures")

    pairs = shared.select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct()
    ends = pairs.select("a").union(pairs.select("b")).toDF("node").distinct()
    paired = tables.stored(nodes.join(ends, "node"), "paired-nodes")
    links = tables.stored(_verified(pairs, paired, docs), "verified")
    groups = tables.stored(components(links), "components")

    for closest in (True, False):
        unsettled = tables.stored(_unsettled(shared, groups, paired), "unsettled")
        crossing = _crossing(unsettled, closest).join(pairs, ["a", "b"], "left_anti")
        more = tables.stored(_verified(crossing, paired, docs), "verified")
        if more.take(1):
            links = links.union(more)
            groups = tables.stored(components(links), "components")

    reached = nodes.drop("sketch").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = reached.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = reached.join(smallest, "component").select("node", "component_id")
    found = sets.join(ids, "node", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id"))
                        .otherwise(F.col("doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each linked group: the one with the smallest
    doc_id, or any if none has one.

    Rows are grouped by a key of their own, so repeated rows and rows without a
    doc_id are copies like any other.
    """
    keyed = tables.stored(tables.packed(docs).withColumn("key", F.monotonically_increasing_id()), "keyed-documents")
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    kept = (groups.join(keyed.select("key", "row.doc_id"), "key").groupBy("component_id").agg(F.min(order).alias("first"))
            .select(F.col("first.key").alias("key")))
    return tables.unpacked(keyed.join(kept, "key", "left_semi"), docs)


def shingle_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(tables.documents(spark, base))
