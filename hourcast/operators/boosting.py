"""Leaf-wise gradient boosting on features binned to bytes.

Each tree grows by its best leaf first, until it has the allowed number of leaves. A leaf's best split
comes from histograms: for every feature and bin the number of rows and the sum of their
gradients. Gradients are rounded to whole numbers once for each tree, so these sums do not depend on the
order or the place in which rows are added up, and a refit gives the same trees.

Features are binned once, into blocks of rows that every model of a job shares. A table of at most
``TASK_ROWS`` rows fits into one task's memory; several models are then fitted at the same time, each in a task of
its own. For a larger table, Spark adds up the histograms of all blocks for each step of a tree. Both ways grow
the same trees.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.session import new_run_folder, ship_package
from hourcast.sources.tables import write_and_reload

BINS = 256
TASK_ROWS = 4_000_000
# Trees after which the scores of a table spread over many tasks are written again.
REBASE = 10
BLOCKS = "keys binary, target binary, fold binary, bins binary, score binary"
TREES = "tree int, node int, feature int, threshold double, low int, high int, value double, gain double"


@dataclass(frozen=True)
class BoostSettings:
    """``max_depth`` -1 sets no limit; ``feature_sample`` is the share of features tried in a tree;
    a split must lower half the squared error by more than ``min_gain``."""

    trees: int = 400
    learning_rate: float = 0.1
    leaves: int = 50
    max_depth: int = 8
    row_sample: float = 1.0
    feature_sample: float = 1.0
    min_leaf: int = 1
    min_gain: float = 0.0
    seed: int = 7


@dataclass(frozen=True)
class Frame:
    """What all models of one table share: bin limits, and the range that gradients are rounded in."""

    limits: list[np.ndarray]
    scale: float


# ------------------------------------------------------------ binning


def bin_limits(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Upper limits of the bins of every feature.

    A feature with up to ``BINS`` different values has one bin for each, with limits half-way between them. Others
    are cut at quantiles of their rows and at quantiles of their different values, so that rare
    high values keep bins of their own.
    """
    named = F.explode(F.array(*[F.struct(F.lit(i).alias("feature"), F.col(c).cast("double").alias("value"))
                                for i, c in enumerate(features)])).alias("cell")
    cells = rows.select(named).select("cell.*").groupBy("feature", "value").agg(F.count("*").alias("n"))
    cells = write_and_reload(rows.sparkSession, cells, f"{new_run_folder(rows.sparkSession, 'feature_values')}/values")
    counts = cells.groupBy("feature").agg(F.count("*").alias("values"))
    few = cells.join(counts.where(F.col("values") <= BINS), "feature").select("feature", "value").toPandas()
    limits = {}
    for feature, values in few.groupby("feature")["value"]:
        values = np.sort(values.to_numpy())
        limits[feature] = (values[1:] + values[:-1]) / 2
    steps = [i / (BINS // 2) for i in range(1, BINS // 2)]
    for feature in set(range(len(features))) - set(limits):
        spread = cells.where(F.col("feature") == feature).agg(F.percentile_approx("value", steps, 10_000)).first()[0]
        usual = rows.agg(F.percentile_approx(F.col(features[feature]).cast("double"), steps, 10_000)).first()[0]
        limits[feature] = np.unique(np.array((spread or []) + (usual or []), np.float64))
    return [limits[i] for i in range(len(features))]


def _pack(batches: Iterator[pa.RecordBatch], limits: list[np.ndarray], base: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            bins = np.stack([np.searchsorted(cut, x).astype(np.uint8) for cut, x in zip(limits, columns[3:], strict=True)])
            parts = [columns[0].view(np.uint64), columns[1].astype(np.float64), columns[2].astype(np.uint8), bins,
                     np.full(batch.num_rows, base)]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts],
                                             ["keys", "target", "fold", "bins", "score"])


@dataclass(frozen=True)
class BinnedTable:
    """Rows packed into stored blocks, with their number and the mean of their target."""

    blocks: DataFrame
    frame: Frame
    rows: int
    mean: float


def bin_table(rows: DataFrame, features: list[str], target: str, fold: str | None = None) -> BinnedTable:
    """Bin ``rows`` once for any number of models. ``fold`` names a column of small whole numbers.

    The features hold no nulls. Rows that are equal in all columns are drawn together when rows are sampled.
    """
    spark = rows.sparkSession
    count, mean, top = rows.agg(F.count("*"), F.avg(target), F.max(F.abs(target))).first()
    if not count:
        raise ValueError("a model needs at least one training row")
    frame = Frame(bin_limits(rows, features), float(2.0 ** (28 - np.ceil(np.log2(max(float(top), 1.0))))))
    ship_package(spark)
    key = F.xxhash64(*rows.columns)
    plain = rows.select(key.alias("key"), F.col(target).cast("double"), (F.col(fold) if fold else F.lit(0)).cast("int").alias("fold"),
                        *[F.col(c).cast("double").alias(c) for c in features])
    blocks = plain.mapInArrow(lambda batches: _pack(batches, frame.limits, float(mean)), BLOCKS)
    folder = new_run_folder(spark, "binned_rows")
    return BinnedTable(write_and_reload(spark, blocks, f"{folder}/blocks"), frame, count, float(mean))


class Rows:
    """Unpacked blocks; ``bins`` has one line for each feature."""

    def __init__(self, blocks: list[dict], features: int):
        def joined(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.frombuffer(b[name], kind) for b in blocks])

        self.keys, self.target = joined("keys", np.uint64), joined("target", np.float64)
        self.fold, self.score = joined("fold", np.uint8), joined("score", np.float64)
        self.bins = np.concatenate([np.frombuffer(b["bins"], np.uint8).reshape(features, -1) for b in blocks], axis=1)

    def drawn(self, settings: BoostSettings, tree: int, held_out: int | None) -> np.ndarray:
        """Which rows a tree is grown from: a hashed share, without the held-out fold."""
        mixed = (self.keys ^ np.uint64((settings.seed << 32) + tree + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        chosen = (mixed >> np.uint64(32)).astype(np.float64) < settings.row_sample * 2.0**32
        return chosen if held_out is None else chosen & (self.fold != held_out)

    def gradient(self, scale: float) -> np.ndarray:
        return np.rint((self.target - self.score) * scale)


def histograms(bins: np.ndarray, features: np.ndarray, part: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Row counts and gradient sums of the rows in ``part``, for each of ``features`` and each bin."""
    own, out = gradient.take(part), np.empty((2, len(features), BINS))
    for i, feature in enumerate(features):
        cells = bins[feature].take(part).astype(np.intp)
        out[0, i], out[1, i] = np.bincount(cells, minlength=BINS), np.bincount(cells, own, BINS)
    return out


# ------------------------------------------------------------ one tree


class Leaf:
    """A leaf with its histograms and its best split; ``path`` numbers the nodes of a tree from 1 down."""

    def __init__(self, path: int, depth: int, sums: np.ndarray, features: np.ndarray, settings: BoostSettings):
        self.path, self.depth, self.sums, self.gain = path, depth, sums, 0.0
        low, below = sums[0].cumsum(1), sums[1].cumsum(1)
        self.rows, self.total = low[0, -1], below[0, -1]
        if depth != settings.max_depth and self.rows >= 2 * settings.min_leaf:
            high, above = self.rows - low, self.total - below
            gain = below**2 / np.maximum(low, 1) + above**2 / np.maximum(high, 1) - self.total**2 / self.rows
            least = max(settings.min_leaf, 1)
            gain[(low < least) | (high < least)] = 0
            at, self.cut = divmod(int(gain.argmax()), BINS)
            self.feature, self.gain = int(features[at]), float(gain[at, self.cut])

    def children(self, low: np.ndarray, features: np.ndarray, settings: BoostSettings) -> tuple[Leaf, Leaf]:
        """Both parts of this leaf, given the histograms of the lower one."""
        return (Leaf(2 * self.path, self.depth + 1, low, features, settings),
                Leaf(2 * self.path + 1, self.depth + 1, self.sums - low, features, settings))


def grow(root: Leaf, split: Callable[[list[Leaf]], list[tuple[Leaf, Leaf]]], settings: BoostSettings, least: float,
         ahead: bool) -> dict[int, tuple[Leaf, Leaf]]:
    """Split the best leaf until the tree has all its leaves or no split gains more than ``least``.

    With ``ahead``, all leaves that would be next are split in one call; those that turn out not to be
    needed are left out again, so the tree stays the same.
    """
    known: dict[int, tuple[Leaf, Leaf]] = {}
    while True:
        order, taken, missing, leaves = [(-root.gain, root.path, root)], {}, [], 1
        while order and leaves < settings.leaves and -order[0][0] > least:
            leaf = heapq.heappop(order)[2]
            leaves += 1
            if leaf.path not in known:
                if ahead:
                    missing.append(leaf)
                    continue
                known[leaf.path], = split([leaf])
            taken[leaf.path] = known[leaf.path]
            for child in taken[leaf.path]:
                heapq.heappush(order, (-child.gain, child.path, child))
        if not missing:
            return taken
        known.update(zip([leaf.path for leaf in missing], split(missing), strict=True))


def tree_features(settings: BoostSettings, tree: int, features: int) -> np.ndarray:
    count = max(1, round(settings.feature_sample * features))
    return np.sort(np.random.default_rng([settings.seed, tree]).permutation(features)[:count])


def tree_nodes(tree: int, root: Leaf, taken: dict[int, tuple[Leaf, Leaf]], frame: Frame, rate: float) -> list[tuple]:
    """The finished tree as rows of ``TREES``; the root is node 0."""
    leaves = {root.path: root} | {child.path: child for pair in taken.values() for child in pair}
    number = {path: i for i, path in enumerate(sorted(leaves))}
    nodes = []
    for path, i in number.items():
        leaf = leaves[path]
        value = rate * leaf.total / max(leaf.rows, 1) / frame.scale
        if path in taken:
            limits = frame.limits[leaf.feature]
            limit = float(limits[leaf.cut]) if leaf.cut < len(limits) else float("inf")
            nodes.append((tree, i, leaf.feature, limit, number[2 * path], number[2 * path + 1], value, leaf.gain / frame.scale**2))
        else:
            nodes.append((tree, i, -1, None, -1, -1, value, 0.0))
    return nodes


# ------------------------------------------------------------ a table in one task


def boost_rows(rows: Rows, frame: Frame, settings: BoostSettings, held_out: int | None) -> list[tuple]:
    """Fit all trees on the rows outside fold ``held_out``; ``rows.score`` then holds the prediction for every row."""
    mean = float(rows.target[rows.fold != held_out].mean()) if held_out is not None else float(rows.score[0])
    rows.score = np.full(len(rows.keys), mean)
    nodes: list[tuple] = [(0, 0, -1, None, -1, -1, mean, 0.0)]
    for tree in range(1, settings.trees + 1):
        features, drawn = tree_features(settings, tree, len(rows.bins)), rows.drawn(settings, tree, held_out)
        gradient = rows.gradient(frame.scale)
        # Rows that were not drawn follow the splits too, so that their scores stay current.
        parts = {1: (np.flatnonzero(drawn), np.flatnonzero(~drawn))}

        def split(leaves: list[Leaf]) -> list[tuple[Leaf, Leaf]]:
            leaf, = leaves
            line, low, high = rows.bins[leaf.feature], [], []
            for part in parts.pop(leaf.path):
                below = line.take(part) <= leaf.cut
                low.append(part[below])
                high.append(part[~below])
            parts[2 * leaf.path], parts[2 * leaf.path + 1] = tuple(low), tuple(high)
            few = low if len(low[0]) <= len(high[0]) else high
            sums = histograms(rows.bins, features, few[0], gradient)
            return [leaf.children(sums if few is low else leaf.sums - sums, features, settings)]

        root = Leaf(1, 0, histograms(rows.bins, features, parts[1][0], gradient), features, settings)
        taken = grow(root, split, settings, 2 * settings.min_gain * frame.scale**2, ahead=False)
        leaves = {1: root} | {child.path: child for pair in taken.values() for child in pair}
        for path, own in parts.items():
            step = settings.learning_rate * leaves[path].total / max(leaves[path].rows, 1) / frame.scale
            for part in own:
                rows.score[part] += step
        nodes += tree_nodes(tree, root, taken, frame, settings.learning_rate)
    return nodes


def _each_job(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for job, blocks in groupby(rows, key=lambda row: row["job"]):
        yield job, list(blocks)


def _in_tasks(table: BinnedTable, jobs: int, work: Callable[[int, Rows], pa.RecordBatch], schema: str) -> DataFrame:
    """Run ``work`` for every job number, each in a task of its own over all blocks of the table."""
    features = len(table.frame.limits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for job, blocks in _each_job(batches):
            yield work(job, Rows(blocks, features))

    numbered = table.blocks.select(F.explode(F.sequence(F.lit(0), F.lit(jobs - 1))).alias("job"), "*")
    return numbered.repartitionById(jobs, "job").mapInArrow(run, schema)


# ------------------------------------------------------------ a table spread over many tasks


def _reach(rows: Rows, drawn: np.ndarray, path: int, splits: dict[int, tuple[int, int]]) -> np.ndarray:
    """Those of the drawn rows that reach the node ``path``."""
    part = drawn
    for shift in range(path.bit_length() - 1, 0, -1):
        feature, cut = splits[path >> shift]
        below = rows.bins[feature].take(part) <= cut
        part = part[~below if path >> (shift - 1) & 1 else below]
    return part


def _add_trees(rows: Rows, trees: list[dict]) -> None:
    """Bring the scores up to date with trees given as ``{leaf path: step}`` and their splits."""
    every = np.arange(len(rows.keys))
    for tree in trees:
        for path, step in tree["steps"].items():
            rows.score[_reach(rows, every, path, tree["splits"])] += step


def boost_blocks(table: BinnedTable, settings: BoostSettings) -> list[tuple]:
    """Fit all trees with one Spark aggregation for each step of a tree; no task holds more than a few blocks."""
    spark, features_all, frame = table.blocks.sparkSession, len(table.frame.limits), table.frame
    nodes: list[tuple] = [(0, 0, -1, None, -1, -1, table.mean, 0.0)]
    blocks, recent = table.blocks, []

    def unpacked(batches: Iterator[pa.RecordBatch], trees: list[dict]) -> Iterator[tuple[dict, Rows]]:
        for batch in batches:
            for block in batch.to_pylist():
                rows = Rows([block], features_all)
                rows.score = rows.score.copy()
                _add_trees(rows, trees)
                yield block, rows

    for tree in range(1, settings.trees + 1):
        features, splits = tree_features(settings, tree, features_all), {}

        def summed(paths: list[int], tree=tree, features=features, splits=splits, recent=recent) -> list[np.ndarray]:
            """Histograms of the nodes ``paths``, added up over all blocks."""
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = np.zeros((len(paths), 2, len(features), BINS))
                for _, rows in unpacked(batches, recent):
                    drawn, gradient = np.flatnonzero(rows.drawn(settings, tree, None)), rows.gradient(frame.scale)
                    for i, path in enumerate(paths):
                        total[i] += histograms(rows.bins, features, _reach(rows, drawn, path, splits), gradient)
                flat = total.transpose(0, 2, 3, 1).reshape(-1, 2).astype(np.int64)
                cells = np.flatnonzero(flat[:, 0])
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(flat[cells, 0]), pa.array(flat[cells, 1])],
                                                 ["cell", "n", "gradient"])

            cells = blocks.mapInArrow(run, "cell long, n long, gradient long").groupBy("cell").agg(F.sum("n"), F.sum("gradient")).toArrow()
            out = np.zeros((len(paths) * len(features) * BINS, 2))
            out[cells.column(0).to_numpy(), 0] = cells.column(1).to_numpy()
            out[cells.column(0).to_numpy(), 1] = cells.column(2).to_numpy()
            return list(out.reshape(len(paths), len(features), BINS, 2).transpose(0, 3, 1, 2))

        def split(leaves: list[Leaf], features=features, splits=splits, summed=summed) -> list[tuple[Leaf, Leaf]]:
            splits.update({leaf.path: (leaf.feature, leaf.cut) for leaf in leaves})
            low = summed([2 * leaf.path for leaf in leaves])
            return [leaf.children(sums, features, settings) for leaf, sums in zip(leaves, low, strict=True)]

        root = Leaf(1, 0, summed([1])[0], features, settings)
        taken = grow(root, split, settings, 2 * settings.min_gain * frame.scale**2, ahead=True)
        leaves = {1: root} | {child.path: child for pair in taken.values() for child in pair}
        recent = [*recent, {"splits": {path: splits[path] for path in taken}, "steps": {
            path: settings.learning_rate * leaf.total / max(leaf.rows, 1) / frame.scale
            for path, leaf in leaves.items() if path not in taken}}]
        nodes += tree_nodes(tree, root, taken, frame, settings.learning_rate)
        if len(recent) == REBASE and tree < settings.trees:
            def rescored(batches: Iterator[pa.RecordBatch], recent=recent) -> Iterator[pa.RecordBatch]:
                for block, rows in unpacked(batches, recent):
                    yield pa.RecordBatch.from_pylist([block | {"score": rows.score.tobytes()}])

            blocks = write_and_reload(spark, blocks.mapInArrow(rescored, BLOCKS), f"{new_run_folder(spark, 'scored_rows')}/blocks")
            recent = []
    return nodes


# ------------------------------------------------------------ models


def fit_models(table: BinnedTable, candidates: list[BoostSettings]) -> DataFrame:
    """Fit one model for each of ``candidates`` on all rows, as rows of ``model int`` and ``TREES``."""
    spark, schema = table.blocks.sparkSession, f"model int, {TREES}"
    if table.rows > TASK_ROWS:
        return spark.createDataFrame([(i, *node) for i, one in enumerate(candidates) for node in boost_blocks(table, one)], schema)
    names, frame = [part.split()[0] for part in schema.split(", ")], table.frame

    def work(job: int, rows: Rows) -> pa.RecordBatch:
        nodes = boost_rows(rows, frame, candidates[job], None)
        kinds = [pa.int32()] * 4 + [pa.float64()] + [pa.int32()] * 2 + [pa.float64()] * 2
        columns = zip(*[(job, *node) for node in nodes], strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return _in_tasks(table, len(candidates), work, schema)


def fold_errors(table: BinnedTable, candidates: list[BoostSettings], folds: int) -> DataFrame:
    """Root mean squared error of every candidate on each fold, fitted on the other folds.

    Returns ``candidate``, ``fold`` and ``rmse``. All fits run at the same time, as tasks of one job.
    """
    if table.rows > TASK_ROWS:
        raise ValueError(f"cross-validation holds a table in each task; {table.rows} rows are more than {TASK_ROWS}")
    frame = table.frame

    def work(job: int, rows: Rows) -> pa.RecordBatch:
        candidate, fold = divmod(job, folds)
        boost_rows(rows, frame, candidates[candidate], fold)
        error = (rows.score - rows.target)[rows.fold == fold]
        return pa.RecordBatch.from_arrays(
            [pa.array([candidate], pa.int32()), pa.array([fold], pa.int32()), pa.array([float(np.sqrt((error**2).mean()))])],
            ["candidate", "fold", "rmse"])

    return _in_tasks(table, len(candidates) * folds, work, "candidate int, fold int, rmse double")


class Forest:
    """Fitted trees side by side in flat arrays; leaves point at themselves."""

    def __init__(self, nodes: DataFrame):
        rows = nodes.select("tree", "node", "feature", "threshold", "low", "high", "value", "gain").orderBy("tree", "node").toPandas()
        trees, nodes_ = rows["tree"].to_numpy(), rows["node"].to_numpy()
        self.roots = np.flatnonzero(nodes_ == 0)
        start, inner = self.roots[np.searchsorted(trees[self.roots], trees)], rows["low"].to_numpy() >= 0
        own = np.arange(len(rows))
        self.feature = np.where(inner, rows["feature"], 0).astype(np.intp)
        self.limit = np.where(inner, rows["threshold"].astype(float), np.inf)
        self.low, self.high = np.where(inner, start + rows["low"], own), np.where(inner, start + rows["high"], own)
        self.value, self.gain, self.inner = rows["value"].to_numpy(), rows["gain"].to_numpy(), inner

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Sum of the trees' values for each row of ``features``."""
        out, flat = np.empty(len(features)), np.ascontiguousarray(features, np.float64).ravel()
        width = features.shape[1] if len(features) else 0
        for lo in range(0, len(features), 2048):
            hi = min(lo + 2048, len(features))
            offset = np.arange(lo, hi)[None] * width
            node = np.repeat(self.roots[:, None], hi - lo, axis=1)
            while True:
                below = flat.take(offset + self.feature.take(node)) <= self.limit.take(node)
                after = np.where(below, self.low.take(node), self.high.take(node))
                if (after == node).all():
                    break
                node = after
            out[lo:hi] = self.value.take(node).sum(0)
        return out

    def importance(self, features: int) -> np.ndarray:
        """Share of the total gain that each feature's splits brought."""
        gains = np.bincount(self.feature[self.inner], self.gain[self.inner], features)
        return gains / (gains.sum() or 1.0)
