"""Groups of near-duplicate documents by a multi-index join of MinHash signatures.

A document's set of word shingles is sketched by 72 MinHash values of 16 bits.
Signatures are split into 12 chunks of 6 values.  Two signatures that differ
in at most 23 values have a chunk that differs in at most one (pigeonhole), so
each chunk is indexed once for each value left out, and such pairs always meet
under a common key.  Pairs are then confirmed on their full shingle sets.

Pairs are never listed within a group.  Each document is first compared with the
hub of its keys, the member that meets the most others, and with the members
beside it when a key is sorted by signature.  What links up is one component and
counts as settled.  Only members of different components that still share a key
are then compared with each other, unless the parities of their sets rule a link
out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathweave.llm.words import Words, as_bytes, mix, text_groups
from pathweave.operators.components import connected_components
from pathweave.session import cut_lineage

CHUNKS, CHUNK_VALUES = 12, 6
VALUES = CHUNKS * CHUNK_VALUES
#: Whole numbers that hold the 1024 parity bits of a set.
PARITIES = 16
_DRAWS = np.random.default_rng(20).integers(1, 1 << 63, size=(2, VALUES, 1), dtype=np.uint64)
_SALTS, _FACTORS = _DRAWS[0], _DRAWS[1] | np.uint64(1)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``width`` words has one shingle, the whole sequence;
    a text without words has none.
    """
    for begin, end in text_groups(texts):
        words = Words(texts[begin:end])
        places = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
        n = max(0, len(words.hashes) - width + 1)
        rolled = np.zeros(n, dtype=np.uint64)
        for i in range(width):
            rolled += words.hashes[i : i + n] * places[i]
        rolled = mix(rolled)
        for i in range(len(words)):
            first, last = words.offsets[i], words.offsets[i + 1]
            if last - first >= width:
                yield np.unique(rolled[first : last - width + 1])
            elif last > first:
                own = words.hashes[first:last]
                yield mix(np.array([np.sum(own * places[: last - first]) + np.uint64(last - first)], dtype=np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a non-empty set, 16 bits each."""
    lowest = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        block = (shingles[None, i : i + 4096] ^ _SALTS) * _FACTORS
        np.minimum(lowest, block.min(axis=1), out=lowest)
    return (mix(lowest) & np.uint64(0xFFFF)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """The index keys of each signature: every chunk with each of its values left out."""
    chunks = signatures.reshape(len(signatures), CHUNKS, 1, CHUNK_VALUES).astype(np.uint64) + np.uint64(1)
    weights = mix(np.arange(1, VALUES + 1, dtype=np.uint64)).reshape(1, CHUNKS, 1, CHUNK_VALUES) | np.uint64(1)
    left_out = np.eye(CHUNK_VALUES, dtype=bool)[None, None]
    seeds = mix(np.arange(VALUES, dtype=np.uint64) + np.uint64(1000)).reshape(1, CHUNKS, CHUNK_VALUES)
    summed = np.where(left_out, np.uint64(0), mix(chunks * weights)).sum(axis=3, dtype=np.uint64)
    return mix(summed + seeds).reshape(len(signatures), VALUES)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, others, signatures = [], [], [], []
            for s in shingle_sets(as_bytes(batch.column(1)), width):
                sizes.append(len(s))
                sums.append(int(np.sum(s).astype(np.int64)))
                others.append(int(np.sum(mix(s ^ np.uint64(0x5BD1E995))).astype(np.int64)))
                signatures.append(signature(s).tobytes() if len(s) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(others, pa.int64()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "h1", "h2", "signature"])

    return run


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of each signature; ``place`` holds the four values after the key's chunk, to sort members by."""
    after = (np.arange(CHUNKS)[:, None] * CHUNK_VALUES + CHUNK_VALUES + np.arange(4)) % VALUES
    for batch in batches:
        for i in range(0, len(batch), 2048):
            part = batch.slice(i, 2048)
            signatures = np.frombuffer(b"".join(part.column(1).to_pylist()), dtype=np.uint16).reshape(len(part), VALUES)
            node = np.repeat(part.column(0).to_numpy(), VALUES)
            place = np.repeat(np.ascontiguousarray(signatures[:, after]).view(np.int64).reshape(len(part), CHUNKS), CHUNK_VALUES, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(chunk_keys(signatures).ravel().view(np.int64)), pa.array(node), pa.array(place.ravel())], ["key", "node", "place"])


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Of each of 1024 hash buckets, whether it holds an odd number of the set's shingles."""
    odd = np.bincount((shingles >> np.uint64(7)).astype(np.int64) & 1023, minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_similar(percent: int) -> Column:
    """Whether two sets can still reach the similarity.

    Where the parities of two sets differ, there is a shingle that only one of
    them has.  So this never rules out a similar pair.
    """
    differing = F.lit(0)
    for i in range(PARITIES):
        differing = differing + F.bit_count(F.col(f"p{i}").bitwiseXOR(F.col(f"q{i}")))
    return (100 + percent) * differing <= (100 - percent) * (F.col("size") + F.col("other_size"))


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, nodes = as_bytes(batch.column(1)), batch.column(0)
            for begin, end in text_groups(texts):
                sets = list(shingle_sets(texts[begin:end], width))
                offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                parities = pa.array([parity_bits(s) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([nodes.slice(begin, end - begin), pa.ListArray.from_arrays(pa.array(offsets), values), parities], ["node", "shingles", "parities"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets reach the similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("x", "y")))
    return both.where(100 * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared"))).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80, rounds: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is ``percent`` or more; ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the document that has
    it.  Null and empty texts are linked with nothing.  A document with a
    null id is linked with nothing either and is kept.  Ids are whole numbers
    and should not repeat.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = cut_lineage(source.mapInArrow(_sketch(width), "doc_id long, n_shingles long, h1 long, h2 long, signature binary"))

    # Documents with equal sets are one node, named by its smallest id.
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    alike = ["n_shingles", "h1", "h2"]
    nodes = cut_lineage(usable.groupBy(*alike).agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")))
    keys = nodes.select("node", "signature").mapInArrow(_index, "key long, node long, place long")
    lone = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("key")
    members = cut_lineage(keys.join(lone, "key"))

    near = members.select("node").distinct()
    sets = source.join(near, source["doc_id"] == near["node"], "left_semi").mapInArrow(_sets(width), "node long, shingles array<long>, parities array<long>")
    sets = cut_lineage(sets)

    crowd = members.groupBy("key").agg(F.count("*").alias("met"))
    met_by = cut_lineage(members.join(crowd, "key").groupBy("node").agg(F.sum("met").alias("met")))
    labels = met_by.withColumn("component", F.col("node"))
    links = None
    for turn in range(rounds + 1):
        labelled = members.join(labels, "node")
        split = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
        labelled = cut_lineage(labelled.join(split, "key"))
        if turn < rounds:
            # By turns the hub of the key and the neighbor in the sorted key; each node tries the two it meets most often.
            if turn % 2:
                other = F.lag(F.struct("node", "component")).over(Window.partitionBy("key").orderBy("place", "node"))
                met = labelled.select(F.col("node").alias("a"), "component", other.alias("other"))
            else:
                hubs = labelled.groupBy("key").agg(F.max_by(F.struct("node", "component"), F.struct("met", "node")).alias("other"))
                met = labelled.select("key", F.col("node").alias("a"), "component").join(hubs, "key")
            met = met.where("component <> other.component").groupBy("a", F.col("other.node").alias("b")).count()
            best = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("count"), "b"))
            pairs = met.withColumn("rank", best).where("rank <= 2").select("a", "b")
        else:
            # Exact for the rest: all members of different components under a common key.
            full = sets.select("node", F.size("shingles").alias("size"), *[F.col("parities")[i].alias(f"p{i}") for i in range(PARITIES)])
            labelled = cut_lineage(labelled.drop("place", "met").join(full, "node"))
            renamed = {"node": "b", "component": "other", "size": "other_size"} | {f"p{i}": f"q{i}" for i in range(PARITIES)}
            close = (F.col("component") < F.col("other")) & _may_be_similar(percent)
            other = labelled.withColumnsRenamed(renamed).withColumnRenamed("key", "common")
            pairs = labelled.join(other, (F.col("key") == F.col("common")) & close).select(F.col("node").alias("a"), "b").distinct()
        found = cut_lineage(_confirmed(pairs, sets, percent))
        links = found if links is None else links.union(found)
        components = connected_components(links)
        labels = cut_lineage(met_by.join(components, "node", "left").select("node", "met", F.coalesce("component", "node").alias("component")))

    named = nodes.join(labels, "node", "left").select(*alike, F.coalesce("component", "node").alias("component"))
    joined = sketches.join(named, alike, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
