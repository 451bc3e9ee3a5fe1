"""Boosted trees and random forests for tables whose inputs have few values each.

Every input is cut into at most ``maxBins`` bins once. A level of a tree then needs only the
weight and the summed target per node, input and bin. Tasks count their rows with numpy, the
counts are added up, and the rows never move. The estimators take MLlib's settings and follow
its rules for thresholds, categories, feature subsets, draws of rows and logistic loss.
"""

from __future__ import annotations

import base64
import functools
import io
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that numpy handles at a time, few enough for the processor's cache.
BLOCK = 32_768
#: Inputs are counted together while their combined bins are at most this many.
COMBINED = 1024
#: Rounds of boosting after which each row's sum is taken from all trees again, which keeps the chain of cached sums short.
RENEWED = 25
#: How often a forest draws a row for one tree (Poisson with mean 1), by a random 16-bit number.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)


def thresholds(values: np.ndarray, weights: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` values halfway between neighbours of the sorted ``values``, with about equal weight between them."""
    middles = (values[:-1] + values[1:]) / 2
    if len(middles) <= most:
        return middles
    below, stride, chosen = np.cumsum(weights), weights.sum() / (most + 1), []
    for i in range(len(middles)):
        target = stride * (len(chosen) + 1)
        if len(chosen) < most and abs(below[i] - target) < abs(below[i + 1] - target):
            chosen.append(middles[i])
    return np.array(chosen)


def find_bins(rows: DataFrame, features: str, weight: str, most: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The thresholds between each input's bins, and which inputs are categories."""
    attributes = rows.schema[features].metadata.get("ml_attr", {}).get("attrs", {})
    categories = {a["idx"]: len(a["vals"]) for a in attributes.get("nominal", []) if "vals" in a}
    if any(size > most for size in categories.values()):
        raise ValueError(f"an input has more than maxBins = {most} categories")
    # One row per input and value.
    found = rows.select(F.posexplode(vector_to_array(features)), F.col(weight).alias("weight")).where(~F.isnan("col")).groupBy("pos", "col").agg(
        F.sum("weight").alias("weight")).toPandas().sort_values(["pos", "col"])
    cuts = [np.zeros(0)] * rows.schema[features].metadata.get("ml_attr", {}).get("num_attrs", found["pos"].max() + 1)
    for at, one in found.groupby("pos"):
        cuts[at] = thresholds(one["col"].to_numpy(), one["weight"].to_numpy(), most - 1)
    for at, size in categories.items():
        cuts[at] = np.arange(size - 1) + 0.5
    return cuts, np.isin(np.arange(len(cuts)), list(categories))


def binned(features: pa.Array, cuts: list[np.ndarray]) -> np.ndarray:
    """Each row's bin per input; values at a threshold belong below it, NaN above all."""
    values = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts))
    return np.stack([np.searchsorted(cut, values[:, i]) for i, cut in enumerate(cuts)], axis=1).astype(np.uint8)


def as_arrays(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray]) -> list[np.ndarray]:
    """The task's rows as bins, labels and weights."""
    parts = [(np.zeros((0, len(cuts)), np.uint8), np.zeros(0), np.zeros(0))]
    parts += [(binned(b.column(0), cuts), b.column(1).to_numpy(), b.column(2).to_numpy()) for b in batches]
    return [np.concatenate(column) for column in zip(*parts)]


def best_splits(weight: np.ndarray, total: np.ndarray, categories: np.ndarray, least: float):
    """The split of each node that lowers the target's variance most.

    ``weight`` and ``total`` (the summed target) have one entry per node, input and bin;
    categories are ordered by their mean target. Returns per node the input's position, the
    bins that go right, and weight and total of both sides. A node that no split improves
    sends everyone left. For targets 0 and 1 this is the split by Gini impurity.
    """
    nodes, _, bins = weight.shape
    mean = np.divide(total, weight, out=np.full(weight.shape, np.inf), where=weight > 0)
    order = np.argsort(np.where(categories[..., None], mean, np.arange(bins)), axis=-1, kind="stable")
    left_w, left_t = (np.cumsum(np.take_along_axis(a, order, -1), -1) for a in (weight, total))
    all_w, all_t = left_w[..., -1:], left_t[..., -1:]
    right_w, right_t = all_w - left_w, all_t - left_t
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left_t**2 / left_w + right_t**2 / right_w - all_t**2 / all_w
        gain = np.where((left_w >= least) & (right_w >= least) & (gain > 1e-9 * all_w), gain, 0.0).reshape(nodes, -1)
    best, each = gain.argmax(-1), np.arange(nodes)
    best = np.where(gain[each, best] > 0, best, bins - 1)
    at, cut = best // bins, best % bins
    right = np.zeros((nodes, bins), bool)
    np.put_along_axis(right, order[each, at], np.arange(bins) > cut[:, None], -1)
    sides = [np.stack([a[each, at, cut], b[each, at, cut]], -1).ravel() for a, b in ((left_w, right_w), (left_t, right_t))]
    return at, right, *sides


def step_down(node: np.ndarray, bins_of: np.ndarray, start: np.ndarray, inputs: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Each row's node one level further down. ``start`` is where a row begins in the flat ``bins_of``."""
    return 2 * node + right.ravel().take(node * right.shape[1] + bins_of.take(start + inputs.take(node)))


def means(weight: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.divide(total, weight, out=np.zeros(len(weight)), where=weight > 0)


class TreesModel(Model, HasFeaturesCol, HasProbabilityCol, DefaultParamsReadable, DefaultParamsWritable):
    """Grown trees. Adds the probability vector of both classes: the sum over trees of the
    leaf's value, which boosted trees pass through the logistic function."""

    grown = Param(Params._dummy(), "grown", "the trees and thresholds as a compressed numpy archive in base 64", TypeConverters.toString)
    logistic = Param(Params._dummy(), "logistic", "whether the sum is half the log odds", TypeConverters.toBoolean)

    @classmethod
    def of(cls, trees: list[tuple], cuts: list[np.ndarray], logistic: bool, features: str) -> TreesModel:
        """``trees`` holds for each tree its levels (inputs and bins that go right) and leaf values."""
        out = io.BytesIO()
        levels = [level for tree, _ in trees for level in tree]
        np.savez_compressed(
            out, depth=len(trees[0][0]), inputs=np.concatenate([np.zeros(0, int), *[inputs for inputs, _ in levels]]),
            right=np.concatenate([np.zeros((0, 1), bool) if not levels else levels[0][1][:0], *[right for _, right in levels]]),
            leaves=np.stack([leaves for _, leaves in trees]), cuts=np.concatenate(cuts), sizes=[len(cut) for cut in cuts])
        return cls()._set(grown=base64.b64encode(out.getvalue()).decode(), logistic=logistic, featuresCol=features)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        grown, logistic = self.getOrDefault("grown"), self.getOrDefault("logistic")

        @F.arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            saved = np.load(io.BytesIO(base64.b64decode(grown)))
            depth, inputs, right, leaves = int(saved["depth"]), saved["inputs"], saved["right"], saved["leaves"]
            cuts = np.split(saved["cuts"], np.cumsum(saved["sizes"])[:-1])
            for batch in batches:
                bins_of = binned(batch, cuts)
                start, summed, at = np.arange(len(bins_of)) * len(cuts), np.zeros(len(bins_of)), 0
                for values in leaves:
                    node = np.zeros(len(bins_of), np.int64)
                    for level in range(depth):
                        node = step_down(node, bins_of, start, inputs[at:at + 2**level], right[at:at + 2**level])
                        at += 2**level
                    summed += values.take(node)
                yield pa.array(1 / (1 + np.exp(-2 * summed)) if logistic else summed.clip(0, 1))

        p = probability(vector_to_array(self.getFeaturesCol()))
        return dataset.withColumn("_one", p).withColumn(self.getProbabilityCol(), array_to_vector(F.array(1 - F.col("_one"), "_one"))).drop("_one")


def combined(sizes: list[int]) -> list[list[int]]:
    """Inputs in groups that are counted together, each of at most ``COMBINED`` bins."""
    groups: list[list[int]] = []
    for one in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = (g for g in groups if math.prod(sizes[i] for i in g) * sizes[one] <= COMBINED)
        if (group := next(fits, None)) is None:
            groups.append(group := [])
        group.append(one)
    return groups


def lossless(values: np.ndarray) -> np.ndarray:
    """``values`` in the smallest type that keeps all of them."""
    with np.errstate(invalid="ignore", over="ignore"):
        return next(one for kind in (np.int8, np.int16, np.float32, np.float64) if np.array_equal(one := values.astype(kind), values) or kind is np.float64)


class BoostedTrees(GBTClassifier):
    """Gradient-boosted trees for the logistic loss. Each level is one short job over cached rows.

    Most of such a job is the way of the rows to the Python workers. A row is therefore kept as
    its combined bins, its weight, negative for label 0, and the sum of its leaves so far.
    """

    def _fit(self, dataset: DataFrame):
        if self.getMaxDepth() == 0:
            return super()._fit(dataset)
        features, label, weight = self.getFeaturesCol(), self.getLabelCol(), self.getWeightCol()
        cuts, categories = find_bins(dataset, features, weight, self.getMaxBins())
        inputs, sizes = len(cuts), [len(cut) + 1 for cut in cuts]
        groups, bins = combined(sizes), max(sizes)
        slots = np.arange(bins) < np.array(sizes)[:, None]
        group_of = np.array([next(g for g, group in enumerate(groups) if i in group) for i in range(inputs)])
        codes_of = [math.prod(sizes[i] for i in group) for group in groups]
        # The bin of each input that a code of its group stands for.
        bin_of = {i: one.astype(np.uint8) for group, n in zip(groups, codes_of) for i, one in zip(group, np.unravel_index(np.arange(n), [sizes[i] for i in group]))}

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            columns = as_arrays(batches, cuts)
            for start in range(0, len(columns[1]), BLOCK):
                bins_of, y, w = (column[start:start + BLOCK] for column in columns)
                codes = [np.ravel_multi_index([bins_of[:, i] for i in g], [sizes[i] for i in g]).astype(np.int16) for g in groups]
                yield pa.record_batch({n: pa.array([c.tobytes()], pa.binary()) for n, c in (("codes", np.stack(codes)), ("signed", np.where(y > 0, w, -w)))})

        def unpacked(row):
            signed = np.frombuffer(row.signed)
            return np.frombuffer(row.codes, np.int16).reshape(len(groups), -1), lossless(signed), np.zeros(len(signed))

        def masks(levels: list) -> list[np.ndarray]:
            """For each group and code, one bit per node below ``levels``: whether inputs of the group let a row end there."""
            ends = 2**len(levels)
            found = [np.full(n, 2**ends - 1, np.uint64) for n in codes_of]
            for level, (at, right) in enumerate(levels):
                half = ends >> level + 1
                for node, i in enumerate(at):
                    left = (2**half - 1) << 2 * node * half
                    found[group_of[i]] &= np.where(right[node].take(bin_of[i]), np.uint64(2**64 - 1 - left), np.uint64(2**64 - 1 - (left << half)))
            return found

        def walked(codes: np.ndarray, top: list[np.ndarray], rest: list) -> np.ndarray:
            """Each row's node: by the masks of the first six levels, then level by level."""
            node = np.bitwise_count(functools.reduce(np.bitwise_and, [mask.take(code) for mask, code in zip(top, codes)]) - np.uint64(1)).astype(np.int64)
            if rest:
                bins_of = np.stack([bin_of[i].take(codes[group_of[i]]) for i in range(inputs)], axis=1).ravel()
                for at, right in rest:
                    node = step_down(node, bins_of, np.arange(0, len(bins_of), inputs), at, right)
            return node

        def with_leaves(added: list[tuple]) -> Callable:
            """Add the given trees to each row's sum."""
            def renew(blocks) -> Iterator[tuple]:
                known = [(masks(levels[:6]), levels[6:], leaves) for levels, leaves in added]
                for codes, signed, margin in blocks:
                    yield codes, signed, margin + sum(leaves.take(walked(codes, top, rest)) for top, rest, leaves in known)
            return renew

        def counted(levels: list, first: bool) -> Callable:
            nodes = 2**len(levels)

            def count(blocks) -> Iterator[np.ndarray]:
                top = masks(levels[:6])
                counts = [np.zeros((2, nodes * n)) for n in codes_of]
                for codes, signed, margin in blocks:
                    signed = signed.astype(float)
                    # The first tree predicts the label itself, as -1 or 1.
                    target = signed if first else 4 * signed / (1 + np.exp(2 * np.copysign(margin, margin * signed)))
                    node, w = walked(codes, top, levels[6:]), np.abs(signed)
                    for both, code, n in zip(counts, codes, codes_of):
                        key = node * n + code
                        both[0] += np.bincount(key, w, both.shape[1])
                        both[1] += np.bincount(key, target, both.shape[1])
                found = np.zeros((2, nodes, inputs, bins))
                for i, of_code in bin_of.items():
                    found[:, :, i] = counts[group_of[i]].reshape(2, nodes, -1) @ (of_code[:, None] == np.arange(bins)).astype(float)
                yield found[:, :, slots]
            return count

        rows = dataset.select(vector_to_array(features), F.col(label).cast("double"), F.col(weight).cast("double"))
        first = rows.mapInArrow(packed, "codes binary, signed binary").rdd.map(unpacked).persist()
        current, trees = first, []
        try:
            for turn in range(self.getMaxIter()):
                before = current
                if turn:
                    renewed = turn % RENEWED == 0
                    current = (first if renewed else before).mapPartitions(with_leaves(trees if renewed else trees[-1:])).persist()
                levels: list[tuple] = []
                for level in range(self.getMaxDepth()):
                    counts = np.zeros((2, 2**level, inputs, bins))
                    counts[:, :, slots] = sum(current.mapPartitions(counted(levels, turn == 0)).collect())
                    if level == 0 and before not in (first, current):
                        before.unpersist()
                    at, right, side_weight, side_total = best_splits(*counts, np.broadcast_to(categories, counts.shape[1:3]), self.getMinInstancesPerNode())
                    levels = [*levels, (at, right)]
                trees = [*trees, (levels, means(side_weight, side_total) * (self.getStepSize() if turn else 1.0))]
        finally:
            current.unpersist()
            first.unpersist()
        return TreesModel.of(trees, cuts, True, features)


class Forest(RandomForestClassifier):
    """A random forest, all trees grown level by level; counts are added up in a shuffle by tree."""

    def _fit(self, dataset: DataFrame):
        if self.getMaxDepth() == 0:
            return super()._fit(dataset)
        features, label, weight = self.getFeaturesCol(), self.getLabelCol(), self.getWeightCol()
        cuts, categories = find_bins(dataset, features, weight, self.getMaxBins())
        trees, seed, least = self.getNumTrees(), self.getSeed() % 2**32, self.getMinInstancesPerNode()
        inputs, bins = len(cuts), max(len(cut) for cut in cuts) + 1
        tried = inputs if trees == 1 else math.ceil(math.sqrt(inputs))

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task, columns = TaskContext.get().partitionId(), as_arrays(batches, cuts)
            for start in range(0, len(columns[1]), BLOCK):
                block = {n: pa.array([c[start:start + BLOCK].tobytes()], pa.binary()) for n, c in zip(("bins", "label", "weight"), columns)}
                yield pa.record_batch({"task": pa.array([task], pa.int32()), "number": pa.array([start // BLOCK], pa.int32()), **block})

        def choices(tree: int, level: int) -> np.ndarray:
            """The inputs that each node of a level may be split by."""
            return np.random.default_rng([seed, tree, level]).random((2**level, inputs)).argsort(-1)[:, :tried]

        def counted(level: int, known) -> Callable:
            def count(rows) -> Iterator[tuple[int, np.ndarray]]:
                blocks = [(r.task, r.number, np.frombuffer(r.bins, np.uint8), np.frombuffer(r.label).astype(np.int64), np.frombuffer(r.weight)) for r in rows]
                for tree in range(trees if blocks else 0):
                    tried_here = np.ascontiguousarray(choices(tree, level).T)
                    counts = np.zeros((tried, 2**level * bins * 2))
                    for task, number, flat, y, w in blocks:
                        times = DRAWS.take(np.random.default_rng([seed, tree, task, number]).integers(0, 65536, len(y), np.uint16))
                        drawn = np.flatnonzero(times)
                        start, node, w = drawn * inputs, np.zeros(len(drawn), np.int64), w.take(drawn) * times.take(drawn)
                        for at, right in known.value[tree]:
                            node = step_down(node, flat, start, at, right)
                        key = node * (2 * bins) + y.take(drawn)
                        for place, one in enumerate(tried_here):
                            counts[place] += np.bincount(key + 2 * flat.take(start + one.take(node)).astype(np.int64), w, counts.shape[1])
                    yield tree, counts
            return count

        def chosen(level: int) -> Callable:
            def choose(one: tuple[int, np.ndarray]):
                tree, counts = one
                zero, ones = np.moveaxis(counts.reshape(tried, 2**level, bins, 2), (3, 1), (0, 1))
                tried_here = choices(tree, level)
                at, right, side_weight, side_total = best_splits(zero + ones, ones, categories[tried_here], least)
                return tree, (tried_here[np.arange(2**level), at], right), means(side_weight, side_total)
            return choose

        context = dataset.sparkSession.sparkContext
        rows = dataset.select(vector_to_array(features), F.col(label).cast("double"), F.col(weight).cast("double"))
        blocks = rows.mapInArrow(packed, "task int, number int, bins binary, label binary, weight binary").persist()
        try:
            levels: list[list] = [[] for _ in range(trees)]
            leaves = {}
            for level in range(self.getMaxDepth()):
                known = context.broadcast(levels)
                sums = blocks.rdd.mapPartitions(counted(level, known)).reduceByKey(np.add, min(trees, context.defaultParallelism))
                for tree, split, values in sums.map(chosen(level)).collect():
                    levels[tree].append(split)
                    leaves[tree] = values / trees
                known.unpersist()
        finally:
            blocks.unpersist()
        return TreesModel.of([(levels[tree], leaves[tree]) for tree in range(trees)], cuts, False, features)
