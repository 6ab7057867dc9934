"""Groups of near-duplicate documents by a forest of sorted MinHash signatures.

Each tree of the forest sorts all documents by its own MinHash values, so
documents that share many word shingles stand next to each other. A document's
candidates are those just before it in a tree, which have the longest common
prefix. How deep that prefix is depends on how crowded the region is, so no
depth has to be chosen.

A crowded region may hold many edited copies of one document, which are like
it but less like each other. So each such region also elects its centre, the
document closest to what most of them have in common, as a candidate for all
others. A group of thousands of copies thus gives a few pairs for each copy
and never all pairs. Candidates are confirmed on their full sets of shingles.

Copies whose original is missing have no such centre, and a few candidates
don't link them all. So groups that share a crowded region and look alike are
then compared in full, document by document, until they are one group or no
link is left between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.texts import Reused, in_parts, window_hashes, with_results, word_hashes
from revlens.llm.work_folder import written

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TREES, DEPTH = 12, 5
#: One bit of each of so many MinHash values is kept to estimate the similarity of candidates.
SKETCH_BITS = 128
#: Equal bits of a pair at the similarity asked for: 112 expected, 94 is over four deviations less.
LEAST_EQUAL_BITS = 94
#: Documents of a region that elect a centre, and the depths at which regions do.
CROWD = 4
CENTRE_DEPTHS = (1, 2, 3)
#: Documents whose sketches, and shingles whose texts, are compared in one task; larger crowds are dealt into blocks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 100_000, 2_000_000

_FACTORS = np.random.default_rng(5).integers(0, 1 << 31, SKETCH_BITS, np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` lower-case words; of all words, if there are fewer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return np.unique(window_hashes(word_hashes(words, len(words)), min(size, len(words)))) if words else np.empty(0, np.uint64)


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The least value of each of the hash functions over a set."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
    return np.min([(values[i : i + 4096] * _FACTORS).min(axis=0) for i in range(0, len(values), 4096)], axis=0)


def sign_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``n_shingles``, ``content`` (a digest of the set), ``signature`` and a sketch in two numbers; NULL for empty sets."""
    def start() -> Callable:
        def sign(texts: list[str]) -> list[tuple]:
            rows = []
            for t in texts:
                found = shingles(t)
                if not len(found):
                    rows.append((0, None, None, None, None))
                    continue
                least = minhash(found)
                rows.append((
                    len(found), xxhash.xxh3_128_digest(found.tobytes()),
                    least[: TREES * DEPTH].astype(">u4").tobytes(),
                    *np.packbits(least >> np.uint32(7) & np.uint32(1)).view(np.int64).tolist(),
                ))
            return rows

        return sign

    results = {"n_shingles": "long", "content": "binary", "signature": "binary", "sketch": "long", "sketch_2": "long"}
    return with_results(docs, [key], text, results, start)


def _token(tree: int, prefix: bytes) -> int:
    return xxhash.xxh3_64_intdigest(prefix, tree) - (1 << 63)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours, centres and members of regions in sorted rows of (tree, prefix, id, sketch, sketch_2).

    Neighbours have ``a`` and ``b``, members ``a`` and ``region``, centres
    ``b``, ``region`` and ``equal``, the bits shared with what is common there.
    Neighbours in crowded regions are left to ``link_crowds``.
    """
    for batch in batches:
        count = batch.num_rows
        if not count:
            continue
        tree, ids = batch["tree"].to_numpy(), batch["id"].to_numpy()
        prefix = np.frombuffer(b"".join(batch["prefix"].to_pylist()), ">u4").reshape(count, DEPTH)
        sketch = np.column_stack([batch["sketch"].to_numpy(), batch["sketch_2"].to_numpy()]).view(np.uint64)
        bits = np.unpackbits(sketch.view(np.uint8), axis=1)
        crowded = np.zeros(count, bool)
        found = []
        for depth in CENTRE_DEPTHS:
            differs = (tree[1:] != tree[:-1]) | (prefix[1:, :depth] != prefix[:-1, :depth]).any(axis=1)
            begins = np.flatnonzero(np.append(True, differs))
            sizes = np.diff(np.append(begins, count))
            region = np.repeat(np.arange(len(begins)), sizes)
            common = np.packbits(2 * np.add.reduceat(bits, begins, axis=0, dtype=np.int32) > sizes[:, None], axis=1)
            equal = SKETCH_BITS - np.bitwise_count(sketch ^ common.view(np.uint64)[region]).sum(axis=1, dtype=np.int64)
            large = sizes >= CROWD
            if depth == 1:
                crowded = large[region]
            # A region at the edge of the batch may go on in another one.
            large[[0, -1]] = True
            member = np.flatnonzero(large[region] & (equal >= LEAST_EQUAL_BITS))
            if len(member):
                tokens = {r: _token(int(tree[begins[r]]), prefix[begins[r], :depth].tobytes()) for r in set(region[member].tolist())}
                names = np.array([tokens[r] for r in region[member].tolist()])
                best = member[np.lexsort((ids[member], -equal[member], region[member]))]
                best = best[np.append(True, region[best][1:] != region[best][:-1])]
                found.append((ids[member], None, names, sketch[member], None))
                found.append((None, ids[best], np.array([tokens[r] for r in region[best].tolist()]), sketch[best], equal[best]))
        for back in (1, 2):
            alike = SKETCH_BITS - np.bitwise_count(sketch[back:] ^ sketch[:-back]).sum(axis=1, dtype=np.int64)
            near = (tree[back:] == tree[:-back]) & (prefix[back:, 0] == prefix[:-back, 0]) & (alike >= LEAST_EQUAL_BITS) & ~crowded[back:]
            a, b = ids[:-back][near], ids[back:][near]
            found.append((np.minimum(a, b), np.maximum(a, b), None, None, None))
        for a, b, region, sketches, number in found:
            size = len(a if a is not None else b)
            columns = [a, b, region, *(sketches.view(np.int64).T if sketches is not None else (None, None)), number]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(size, pa.int64()) if c is None else pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns],
                names=["a", "b", "region", "sketch", "sketch_2", "equal"],
            )


def forest_candidates(signed: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) to confirm: documents with their centres, and neighbours in sparse regions.

    The order of a tree is dealt over many tasks. Neighbours that a border
    parts are found in the other trees.
    """
    size = 4 * DEPTH
    rows = signed.select(
        F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "id", "signature", "sketch", "sketch_2"
    ).select("tree", F.expr(f"substring(signature, 1 + tree * {size}, {size})").alias("prefix"), "id", "sketch", "sketch_2")
    ordered = rows.repartitionByRange("tree", "prefix", "id").sortWithinPartitions("tree", "prefix", "id")
    found = ordered.mapInArrow(_walk, "a long, b long, region long, sketch long, sketch_2 long, equal long")
    found = written(found, "regions")
    centres = found.where("a IS NULL").groupBy("region").agg(
        F.max(F.struct("equal", -F.col("b"), "b", F.col("sketch").alias("x"), F.col("sketch_2").alias("y"))).alias("centre")
    ).select("region", "centre.*")
    equal = SKETCH_BITS - F.bit_count(F.col("sketch").bitwiseXOR(F.col("x"))) - F.bit_count(F.col("sketch_2").bitwiseXOR(F.col("y")))
    to_centres = found.where("b IS NULL").select("region", "a", "sketch", "sketch_2").join(
        centres.select("region", "b", "x", "y").hint("rebalance"), "region"
    ).where((F.col("a") != F.col("b")) & (equal >= LEAST_EQUAL_BITS))
    pairs = found.where("region IS NULL").select("a", "b").unionByName(
        to_centres.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
    return pairs.distinct()


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (``a``, ``b``) whose shingles are similar enough; ``texts`` has ``id`` and ``text``."""
    both = pairs.join(texts.toDF("a", "text_a").hint("merge"), "a").join(texts.toDF("b", "text_b").hint("merge"), "b").select("a", "b", "text_a", "text_b")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = Reused(shingles, 64)
        for batch in in_parts(batches):
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = sets[x], sets[y]
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= SIMILARITY_PERCENT * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(similar, "a long, b long")


def _merged(of: np.ndarray, linked: Callable[[int], np.ndarray]) -> pa.Table:
    """Links (``a``, ``b``) between the groups ``of`` rows, where ``linked`` tells which rows one row is linked with.

    Of two linked rows one asks, unless both are already joined with the
    largest group. So a crowd with many links needs few questions.
    """
    groups, label, sizes = np.unique(of, return_inverse=True, return_counts=True)
    first, home = label.copy(), np.flatnonzero(label == sizes.argmax())[0]
    for row in range(len(label)):
        if label[row] == label[home]:
            continue
        joined = np.zeros(len(groups), bool)
        joined[label[linked(row)]] = True
        joined[label[row]] = True
        label[joined[label]] = joined.argmax()
    a, at = np.unique(first, return_index=True)
    b = label[at]
    return pa.table({"a": groups[a[a != b]], "b": groups[b[a != b]]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _look_alike(rows: pa.Table) -> pa.Table:
    """Links between groups that have documents with similar sketches."""
    sketch = np.column_stack([rows["sketch"].to_numpy(), rows["sketch_2"].to_numpy()]).view(np.uint64)
    return _merged(rows["of"].to_numpy(), lambda row: (
        SKETCH_BITS - np.bitwise_count(sketch ^ sketch[row]).sum(axis=1, dtype=np.int64) >= LEAST_EQUAL_BITS
    ))


def _share_shingles(rows: pa.Table) -> pa.Table:
    """Links between groups that have documents with similar sets of shingles."""
    sets = [shingles(text.as_py()) for text in rows["text"]]
    sizes = np.array([len(s) for s in sets])
    begins = np.cumsum(sizes) - sizes
    values, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.add.reduceat(uses[codes] > 1, begins, dtype=np.int64)

    def linked(row: int) -> np.ndarray:
        if 100 * shared[row] < SIMILARITY_PERCENT * sizes[row]:  # too much that no other document has
            return np.zeros(len(sizes), bool)
        own = np.zeros(len(values), bool)
        own[codes[begins[row] : begins[row] + sizes[row]]] = True
        common = np.add.reduceat(own[codes], begins, dtype=np.int64)
        return 100 * common >= SIMILARITY_PERCENT * (sizes + sizes[row] - common)

    return _merged(rows["of"].to_numpy(), linked)


def _in_blocks(members: DataFrame, crowd: str, parts: DataFrame, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links that ``compare`` finds in each crowd; ``parts`` says into how many blocks to deal it. Every two blocks meet."""
    own = F.pmod(F.xxhash64("id"), "parts")
    dealt = members.join(parts, crowd).withColumn("own", own).withColumn("other", F.explode(
        F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
            F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.col("own")))
    ))
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    return dealt.drop("parts", "own", "other").groupBy(crowd, "low", "high").applyInArrow(compare, "a long, b long")


def link_crowds(docs: DataFrame, sets: DataFrame, found: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between groups ``found`` so far that candidates missed in crowded regions.

    Two similar documents share the region of at least one tree, but for one
    pair in ten million. Groups that look alike there form a crowd, and all
    documents of a crowd that are in different groups are compared.
    """
    size = 4 * DEPTH
    grouped = written(sets.join(found, "id", "left").select(
        "id", F.coalesce("component", "id").alias("of"), "n_shingles", "signature", "sketch", "sketch_2"
    ), "groups")
    trees = grouped.select(F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "*")
    members = trees.select(
        F.xxhash64("tree", F.expr(f"substring(signature, 1 + tree * {size}, 4)")).alias("region"), "id", "of", "sketch", "sketch_2"
    )
    several = F.min("of") < F.max("of")
    parts = F.ceil(F.count("*") / BLOCK_DOCUMENTS)
    regions = members.groupBy("region").agg(parts.alias("parts"), (several & (F.count("*") >= CROWD)).alias("open"))
    alike = connected_components(_in_blocks(members, "region", regions.where("open").drop("open"), _look_alike))
    crowds = alike.select(F.col("id").alias("of"), F.col("component").alias("crowd"))
    crowds = crowds.unionByName(crowds.select(F.col("crowd").alias("of"), "crowd").distinct())
    members = written(grouped.select("id", "of", "n_shingles").join(crowds, "of"), "crowds")
    if members.isEmpty():
        return found.toDF("a", "b").limit(0)
    parts = members.groupBy("crowd").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    texts = docs.join(members.drop("n_shingles").hint("merge"), "id")
    return _in_blocks(texts, "crowd", parts, _share_shingles)


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if they share at least three quarters of their
    distinct five-word shingles, and ``component_id`` is the smallest key that
    links lead to. Only that document is ``kept``. NULL and empty texts have
    no shingles and are linked with nothing. Keys are distinct integers.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = written(sign_documents(docs, "id", "text"), "signatures")
    # Equal sets have one representative from here on.
    sets = signed.where("n_shingles > 0").groupBy("content").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch"),
        F.first("sketch_2").alias("sketch_2"), F.first("n_shingles").alias("n_shingles"),
    )
    pairs = written(forest_candidates(sets), "pairs")
    members = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = written(docs.join(members.hint("merge"), "id", "left_semi"), "candidates")
    found = connected_components(confirm(pairs, texts))
    found = connected_components(found.toDF("a", "b").unionByName(link_crowds(docs, sets, found)))
    groups = sets.select("content", "id").join(found, "id", "left").select(
        "content", F.coalesce("component", "id").alias("component")
    ).hint("rebalance")  # so that Spark can split a set that many documents share
    component = F.coalesce("component", "id")
    return signed.select("id", "n_shingles", "content").join(groups, "content", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
