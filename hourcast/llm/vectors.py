"""Near-duplicate embeddings by product quantisation with exact reranking."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.components import connected_components
from hourcast.llm.work import map_batches, stored

# The quantiser is fitted on at most this many vectors, chosen by hash; all vectors are indexed.
SAMPLE = 65_536
CODEWORDS = 64
SUBSPACE = 8
# Inverted lists in which each vector is posted: those with the nearest centres.
PROBES = 16
# Full vectors, and codes, that one group holds.
BLOCK = 2_048
POSTS = 32_768


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """At most ``k`` centres of ``points``; deterministic, starting from evenly spread points."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(rounds):
        closest = nearest(points, centres)
        counts = np.bincount(closest, minlength=len(centres))
        sums = np.stack([np.bincount(closest, column, len(centres)) for column in points.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre of each point, found for a few thousand points at a time."""
    parts = [squared_distances(points[i:i + BLOCK], centres).argmin(1) for i in range(0, len(points), BLOCK)]
    return np.concatenate(parts) if parts else np.zeros(0, int)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T, 0)


@dataclass
class Quantiser:
    """Coarse centres, and for each subspace the codewords of what the centres leave over."""

    centres: np.ndarray
    codewords: list[np.ndarray]

    def parts(self) -> list[slice]:
        return [slice(i, i + SUBSPACE) for i in range(0, self.centres.shape[1], SUBSPACE)]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest lists (the vector's own first), codes and distance to the decoded vector, for each unit vector."""
        away = squared_distances(vectors, self.centres)
        probes = np.argsort(away, axis=1, kind="stable")[:, :PROBES]
        rest = vectors - self.centres[probes[:, 0]]
        codes = np.stack([nearest(rest[:, p], c) for p, c in zip(self.parts(), self.codewords, strict=True)], 1)
        decoded = np.concatenate([c[codes[:, i]] for i, c in enumerate(self.codewords)], axis=1)
        return probes, codes.astype(np.uint8), np.sqrt(((rest - decoded)**2).sum(1))

    def decode(self, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return self.centres[lists] + np.concatenate([c[codes[:, i]] for i, c in enumerate(self.codewords)], axis=1)


def fit_quantiser(sample: np.ndarray, lists: int) -> Quantiser:
    centres = k_means(sample, lists)
    rest = sample - centres[nearest(sample, centres)]
    return Quantiser(centres, [k_means(rest[:, i:i + SUBSPACE], CODEWORDS) for i in range(0, sample.shape[1], SUBSPACE)])


def unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.array(vectors.tolist(), np.float64)
    scaled = matrix / np.abs(matrix).max(1)[:, None]
    return scaled / np.sqrt((scaled**2).sum(1))[:, None]


def _homes(batches: Iterator[pa.RecordBatch], quantiser: Quantiser) -> Iterator[pa.RecordBatch]:
    """Add to each vector the inverted list of its nearest centre."""
    for batch in batches:
        for part in (batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)):
            lists = nearest(unit(part.column("vector").to_pandas()), quantiser.centres)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(lists.astype(np.int32))], [*part.schema.names, "list"])


def _posts(batches: Iterator[pa.RecordBatch], quantiser: Quantiser) -> Iterator[pa.RecordBatch]:
    """Post each vector's codes in the lists whose centres are nearest to it."""
    for batch in batches:
        for part in (batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)):
            probes, codes, error = quantiser.encode(unit(part.column("vector").to_pandas()))
            width = probes.shape[1]
            heads = np.concatenate([probes[:, :1].astype("<i4").view(np.uint8), error.astype("<f4")[:, None].view(np.uint8), codes], axis=1)
            coded = np.repeat(np.array([row.tobytes() for row in heads], object), width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part.column("node").to_numpy(zero_copy_only=False), width)),
                 pa.array(probes.ravel().astype(np.int32)), pa.array(coded, pa.binary())],
                ["node", "list", "coded"])


def _candidates(askers: pd.DataFrame, posts: pd.DataFrame, quantiser: Quantiser, radius: float) -> pd.DataFrame:
    """Which vectors have to be compared in full with which lists, as ``(node, list)``.

    Distances from full vectors to decoded ones are summed from one look-up table per subspace. They
    are off by at most the coding error, so no pair within the radius is lost here. A pair found
    sends both of its vectors to the other's list.
    """
    if askers.empty or posts.empty:
        return pd.DataFrame({"node": pd.Series(dtype="int64"), "list": pd.Series(dtype="int32")})
    heads = np.frombuffer(b"".join(posts["coded"]), np.uint8).reshape(len(posts), -1)
    homes = heads[:, :4].copy().view("<i4").ravel()
    order = np.argsort(homes, kind="stable")
    heads, homes, nodes = heads[order], homes[order], posts["node"].to_numpy()[order]
    limit = (radius + heads[:, 4:8].copy().view("<f4").ravel() + 1e-4)**2
    codes = heads[:, 8:]
    lengths = np.concatenate([(quantiser.decode(homes[i:i + BLOCK], codes[i:i + BLOCK])**2).sum(1) for i in range(0, len(homes), BLOCK)])
    least = ((1 + lengths - limit) / 2).astype(np.float32)
    lists, starts = np.unique(homes, return_index=True)
    own, full = askers["node"].to_numpy(), unit(askers["vector"])
    asked, found = [], np.zeros(len(nodes), bool)
    for lo in range(0, len(own), 128):
        part = full[lo:lo + 128]
        alike = (part @ quantiser.centres[lists].T).astype(np.float32)[:, np.repeat(np.arange(len(lists)), np.diff([*starts, len(homes)]))]
        for i, (columns, words) in enumerate(zip(quantiser.parts(), quantiser.codewords, strict=True)):
            alike += np.take((part[:, columns] @ words.T).astype(np.float32), codes[:, i], axis=1)
        near = (alike >= least) & (own[lo:lo + 128, None] != nodes)
        found |= near.any(0)
        rows, columns = np.nonzero(np.logical_or.reduceat(near, starts, axis=1))
        asked.append(pd.DataFrame({"node": own[lo + rows], "list": lists[columns]}))
    back = pd.DataFrame({"node": nodes[found], "list": np.full(found.sum(), askers["list"].iloc[0])})
    return pd.concat([*asked, back]).astype({"node": "int64", "list": "int32"})


def _match(queries: pd.DataFrame, members: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between one block of queries and one block of an inverted list, by exact cosine.

    Returns for each node how many rows it links with here, and the smallest node it reaches
    through links of this group.
    """
    if queries.empty or members.empty:
        return pd.DataFrame({"node": [], "links": [], "reaches": []}).astype("int64")
    a, b = unit(queries["vector"]), unit(members["vector"])
    own, other = queries["node"].to_numpy(), members["node"].to_numpy()
    cosines = a @ b.T
    near = cosines >= threshold
    # A matrix product may round the two directions of a pair differently, so close calls are summed in one order.
    edge = np.abs(cosines - threshold) < 1e-9
    for i in np.flatnonzero(edge.any(1)):
        near[i, edge[i]] = (b[edge[i]] * a[i]).sum(1) >= threshold
    near &= own[:, None] != other
    links = (near * members["copies"].to_numpy()[None]).sum(1)
    reach, reached = own.copy(), other.copy()
    top = np.iinfo(np.int64).max
    while True:
        new = np.minimum(reached, np.where(near, reach[:, None], top).min(0))
        newer = np.minimum(reach, np.where(near, new[None], top).min(1))
        if (new == reached).all() and (newer == reach).all():
            break
        reach, reached = newer, new
    out = pd.DataFrame({"node": np.append(own, other), "links": np.append(links, 0 * other), "reaches": np.append(reach, reached)})
    return out[(out["links"] > 0) | (out["node"] != out["reaches"])]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group what hangs together.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers; other columns are ignored.
    Returns one row per row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id in the group) and ``kept`` (whether that is its own). Vectors that are null, zero,
    or hold null or non-finite components link with nothing. Vectors of different lengths never link.

    Equal vectors are one node from the start, so copies cost nothing. Each node's short code is
    posted in the inverted lists nearest to it, and each full vector meets the codes posted in its
    own list. Only vectors that come close to a code there are compared in full. No wrong link can
    come of that; a link is missed only if neither vector is posted in the other's list.
    """
    element = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    numbers = F.col("embedding").cast(f"array<{element}>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, numbers).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")), "vectors")
    lengths = nodes.groupBy(F.size("vector").alias("length")).count().collect()
    rows = rows.select("vec_id", "node")
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not lengths:
        return alone
    found = stored(reduce(DataFrame.unionByName, [
        _linked(nodes.where(F.size("vector") == length), count, element, threshold) for length, count in lengths]), "vector_links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "reaches"))
    named = nodes.select("node", "first_id", "copies").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(least, "component").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "copies"), "vector_groups")
    # At most 1,000 vectors can make up a thousandth of all rows each; their copies stay where they are.
    common = F.broadcast(named.where(F.col("copies") * 1000 >= named.agg(F.sum("copies")).first()[0]))
    others = rows.where("node is not null").join(common.select("node"), "node", "left_anti").join(named, "node")
    return rows.join(common, "node").unionByName(others).select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    ).unionByName(alone.where("node is null"))


def _spread(full: DataFrame, partners: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """Cut both sides of every list into blocks and pair each block of one side with each of the other."""
    sizes = full.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    plan = stored(sizes.join(partners.groupBy("list").agg(F.ceil(F.count("*") / block).alias("blocks")), "list"), "blocks")
    first, salt = F.lit(0).cast("long"), F.xxhash64(F.lit(7), "node")
    left = full.join(plan, "list").withColumn("part", F.pmod(salt, "parts")).withColumn(
        "block", F.explode(F.sequence(first, F.col("blocks") - 1)))
    right = partners.join(plan, "list").withColumn("block", F.pmod(salt, "blocks")).withColumn(
        "part", F.explode(F.sequence(first, F.col("parts") - 1)))
    return left.drop("parts", "blocks"), right.drop("parts", "blocks")


def _linked(nodes: DataFrame, count: int, element: str, threshold: float) -> DataFrame:
    """Link counts and reachable nodes, as ``(node, links, reaches)``, among ``count`` vectors of one length."""
    radius = float(np.sqrt(2 - 2 * threshold)) + 1e-7
    lists = min(SAMPLE // 16, int(np.sqrt(count)))
    sample = unit(nodes.orderBy(F.xxhash64("node"), "node").limit(min(SAMPLE, 64 * lists)).select("vector").toPandas()["vector"])
    quantiser = fit_quantiser(sample, lists)
    homes = map_batches(nodes.select("node", "vector", "copies"), partial(_homes, quantiser=quantiser),
                        f"node long, vector array<{element}>, copies long, list int")
    posts = map_batches(nodes.select("node", "vector"), partial(_posts, quantiser=quantiser), "node long, list int, coded binary")

    def candidates(askers: pd.DataFrame, posted: pd.DataFrame) -> pd.DataFrame:
        return _candidates(askers, posted, quantiser, radius)

    def match(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        return _match(queries, members, threshold)

    key = ["list", "part", "block"]
    left, right = _spread(homes.drop("copies"), posts, POSTS)
    asked = stored(left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(candidates, "node long, list int").distinct(), "asked")
    left, right = _spread(nodes.select("node", "vector").join(asked, "node"), homes.join(asked.select("node").distinct(), "node", "left_semi"), BLOCK)
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(match, "node long, links long, reaches long")
