"""Decision-tree ensembles on a bounded matrix of labelled rows.

Forests, boosted trees and boosted stumps share one tree: a weighted regression
tree that tries every distinct value as a split point. For 0/1 targets its gain
is the Gini impurity decrease, for logistic boosting the second-order loss
reduction. Spark runs each independent fit as one task (see ``models``).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

from .vectors import SparseRows


# Places of rows in trees that are followed at a time when scoring.
PLACES_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class ForestPreset:
    trees: int
    depth: int | None = None  # None: until leaves hold one label
    max_features: str = "sqrt"  # or "log2"
    seed: int = 42


@dataclass(frozen=True)
class BoostPreset:
    trees: int = 1500
    rate: float = 0.13
    depth: int = 3
    min_child_weight: float = 1.0
    min_split_loss: float = 0.5
    column_share: float = 0.6  # drawn once per tree
    penalty: float = 1.0
    seed: int = 27


@dataclass(frozen=True)
class StumpPreset:
    rounds: int = 1000


class Matrix:
    """Training rows, stored by their values above the smallest of each feature.

    Every such value is an entry at the slot of its feature and rank. A slot is
    also a split point: rows with an entry there or at a later slot of the
    feature go right. Features with one value have no slots.
    """

    def __init__(self, features: np.ndarray | SparseRows, labels: np.ndarray):
        self.labels = np.asarray(labels, float)
        self.width = features.shape[1]
        thresholds, first = [], {}
        rows, slots, count = [np.empty(0, int)], [np.empty(0, int)], 0
        for feature, column in enumerate(features.T) if isinstance(features, np.ndarray) else features.columns():
            values, ranks = np.unique(column, return_inverse=True)
            if len(values) > 1:
                above = np.flatnonzero(ranks)
                rows.append(above)
                slots.append(ranks[above] - 1 + count)
                middle = values[:-1] + np.diff(values) / 2
                thresholds.append(np.where(middle < values[1:], middle, values[:-1]))
                first[feature] = count
                count += len(values) - 1
        self.varied = np.array(list(first), int)
        self.starts = np.array(list(first.values()), int)
        self.ends = np.append(self.starts[1:], count)
        self.rows, self.slots, self.count = np.concatenate(rows), np.concatenate(slots), count
        self.thresholds = np.concatenate([np.empty(0), *thresholds])


@dataclass
class Trees:
    """Trees in flat arrays. A row goes left up to the threshold; a leaf leads to itself."""

    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)
    depth: int = 0
    link: str = "mean"  # of the trees' values: mean, sum, or logistic of the sum
    # For trees with versions: the first version without the node, and the node in its place.
    until: np.ndarray | None = None
    later: np.ndarray | None = None

    def add_node(self, value: float) -> int:
        node = len(self.value)
        for part, item in ((self.feature, 0), (self.threshold, math.inf), (self.left, node), (self.right, node),
                           (self.value, value), (self.gain, 0.0)):
            part.append(item)
        return node

    def packed(self) -> Trees:
        """The same trees as compact arrays."""
        return Trees(*[np.asarray(a, np.int32) if i in (0, 2, 3, 6) else np.asarray(a, float) for i, a in enumerate(
            (self.feature, self.threshold, self.left, self.right, self.value, self.gain, self.roots))],
            self.depth, self.link)

    def values_at(self, x: np.ndarray, depths: tuple[int | None, ...] = (None,)) -> np.ndarray:
        """Value each row reaches in each tree after so many levels: (depths, rows, trees)."""
        node = np.tile(self.roots, (len(x), 1))
        cells, starts = np.ascontiguousarray(x).ravel(), np.arange(len(x))[:, None] * x.shape[1]
        below = np.stack([self.right, self.left], axis=1).ravel()
        stops = [self.depth if d is None else min(d, self.depth) for d in depths]
        out = np.empty((len(depths), *node.shape))
        for level in range(self.depth + 1):
            for i, stop in enumerate(stops):
                if stop == level:
                    out[i] = np.take(self.value, node)
            if level < max(stops):
                goes_left = np.take(cells, starts + np.take(self.feature, node)) <= np.take(self.threshold, node)
                node = np.take(below, 2 * node + goes_left)
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of a 1 for each row, a few rows at a time, so that their places in all trees stay in the cache."""
        step = max(1, PLACES_AT_ONCE // max(1, len(self.roots)))
        return np.concatenate([self._chances(x[i:i + step]) for i in range(0, max(1, len(x)), step)])

    def _chances(self, x: np.ndarray) -> np.ndarray:
        values = self.values_at(x)[0]
        if self.link == "mean":
            return values.mean(axis=1)
        total = values.sum(axis=1)
        return 1 / (1 + np.exp(-total)) if self.link == "logistic" else np.clip(total, 0, 1)

    def version_chances(self, x: np.ndarray, versions: int) -> np.ndarray:
        """Chance of a 1 for each row in each version of a forest: (rows, versions)."""
        total = np.zeros((len(x), versions))
        for root in self.roots:
            # A row is followed once for all versions, and apart from where they part.
            row, start, end = np.arange(len(x)), np.zeros(len(x), int), np.full(len(x), versions)
            node, reached = np.full(len(x), root), []
            while len(row):
                until = self.until[node]
                parts = end > until
                others = row[parts], np.maximum(start, until)[parts], end[parts], self.later[node[parts]]
                end = np.minimum(end, until)
                leaf, here = self.left[node] == node, start < end
                done = leaf & here
                reached.append((row[done], start[done], end[done], self.value[node[done]]))
                row, start, end, node = (v[here & ~leaf] for v in (row, start, end, node))
                goes_left = x[row, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
                row, start, end, node = (np.append(*pair) for pair in zip((row, start, end, node), others))
            row, start, end, value = map(np.concatenate, zip(*reached)) if reached else (row, start, end, row)
            order = np.lexsort((start, row))
            total += np.repeat(value[order], (end - start)[order]).reshape(total.shape)
        return total / len(self.roots)

    def importances(self, width: int) -> np.ndarray:
        """Mean share of the impurity decrease per feature; sums to 1 if any tree splits."""
        ends = [*self.roots[1:], len(self.value)]
        shares = [np.bincount(self.feature[a:b], self.gain[a:b], width) for a, b in zip(self.roots, ends)]
        shares = [s / s.sum() for s in shares if s.sum() > 0]
        return np.mean(shares, axis=0) if shares else np.zeros(width)


def joined(parts: list[Trees]) -> Trees:
    """One model from blocks of trees, in order."""
    starts = np.cumsum([0, *[len(p.value) for p in parts]])
    flat = lambda name: np.concatenate([getattr(p, name) for p in parts])
    moved = lambda name: np.concatenate([getattr(p, name) + s for p, s in zip(parts, starts)]).astype(np.int32)
    versions = (flat("until"), moved("later")) if parts[0].until is not None else ()
    return Trees(flat("feature"), flat("threshold"), moved("left"), moved("right"), flat("value"), flat("gain"),
                 moved("roots"), max(p.depth for p in parts), parts[0].link, *versions)


def _split_gains(data: Matrix, entries: np.ndarray, sums: np.ndarray, sizes: np.ndarray, total: float, size: float,
                 penalty: float, min_weight: float) -> np.ndarray:
    """Gain of every split point for the rows of a node; minus infinity where a side is too small."""
    def right_of(values: np.ndarray) -> np.ndarray:
        upto = np.cumsum(np.bincount(data.slots[entries], values[data.rows[entries]], data.count))
        before = np.concatenate([[0.0], upto])[:-1]
        return np.repeat(upto[data.ends - 1], data.ends - data.starts) - before

    right, right_size = right_of(sums), right_of(sizes)
    left, left_size = total - right, size - right_size
    least = max(min_weight, 1e-12 * size)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left ** 2 / (left_size + penalty) + right ** 2 / (right_size + penalty) - total ** 2 / (size + penalty)
    return np.where(np.minimum(left_size, right_size) >= least, gain, -np.inf)


def grow(trees: Trees, data: Matrix, target: np.ndarray, weight: np.ndarray, depth: int | None, draw,
         penalty: float = 0.0, min_weight: float = 0.0, min_gain: float = -math.inf, scale: float = 1.0) -> np.ndarray:
    """Add one tree to ``trees``; returns the value that each training row gets.

    ``draw()`` yields groups of positions in ``data.varied``. A node takes the
    best split of the first group that has one.
    """
    sums = target * weight

    def leaf(rows: np.ndarray) -> int:
        size = weight[rows].sum()
        return trees.add_node(scale * float(sums[rows].sum()) / (size + penalty) if size else 0.0)

    rows = np.flatnonzero(weight > 0)
    root = leaf(rows)
    trees.roots.append(root)
    fitted = np.full(len(target), trees.value[root])
    todo = [(root, rows, np.flatnonzero(weight[data.rows] > 0), 0)]
    while todo:
        node, rows, entries, level = todo.pop()
        trees.depth = max(trees.depth, level)
        fitted[rows] = trees.value[node]
        if len(rows) < 2 or level == depth or not data.count or np.ptp(target[rows]) == 0:
            continue
        gains = _split_gains(data, entries, sums, weight, sums[rows].sum(), weight[rows].sum(), penalty, min_weight)
        best = np.maximum.reduceat(gains, data.starts)
        chosen = next((group[best[group].argmax()] for group in draw() if best[group].max() > min_gain), None)
        if chosen is None:
            continue
        start, end = data.starts[chosen], data.ends[chosen]
        slot = start + int(gains[start:end].argmax())
        right = np.zeros(len(target), bool)
        right[data.rows[entries[(data.slots[entries] >= slot) & (data.slots[entries] < end)]]] = True
        sides = [(rows[right[rows] == side], entries[right[data.rows[entries]] == side]) for side in (False, True)]
        if all(len(part) for part, _ in sides):
            trees.feature[node], trees.threshold[node] = int(data.varied[chosen]), float(data.thresholds[slot])
            trees.gain[node] = max(float(gains[slot]), 0.0)
            trees.left[node], trees.right[node] = (leaf(part) for part, _ in sides)
            todo += [(child, *side, level + 1) for child, side in zip((trees.left[node], trees.right[node]), sides)]
    return fitted


def _codes(data: Matrix) -> np.ndarray:
    """Rank of every row's value in each feature that varies."""
    feature = np.searchsorted(data.starts, data.slots, side="right") - 1
    codes = np.zeros((len(data.labels), len(data.varied)), np.min_scalar_type(int((data.ends - data.starts).max(initial=0))
                                                                              if len(data.varied) else 0))
    codes[data.rows, feature] = data.slots - data.starts[feature] + 1 if len(feature) else 0
    return codes


def _mixed(seed: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers, one per seed."""
    seed = (seed ^ (seed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    seed = (seed ^ (seed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return seed ^ (seed >> np.uint64(31))


def _best_splits(codes: np.ndarray, drawn: np.ndarray, at: np.ndarray, weight: np.ndarray, hit: np.ndarray,
                 size: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best split of every node that has one: node, position in ``drawn``, highest rank on the left, gain.

    ``codes`` holds the drawn features of each row, ``at`` its node. One sort puts each
    node's rows in the order of each feature, with weight and label in the lowest bits.
    """
    some = drawn.shape[1]
    low = int(weight.max()).bit_length() + 1
    middle = int(codes.max()).bit_length() + low
    keys = (at[:, None] * some + np.arange(some)) << middle
    keys |= codes.astype(np.int64) << low
    keys |= (weight * 2 + hit)[:, None]
    keys = np.sort(keys, axis=None)
    count = (keys & ((1 << low) - 1)) >> 1
    left, left_hits = np.cumsum(count), np.cumsum(count * (keys & 1))
    value = keys >> low
    last = np.flatnonzero(value[1:] != value[:-1])
    group = keys[last] >> middle
    inside = group == keys[last + 1] >> middle
    last, group = last[inside], group[inside]
    node, position = np.divmod(group, some)
    before = lambda totals: (some * (np.cumsum(totals) - totals))[node] + position * totals[node]
    a, x = left[last] - before(size), left_hits[last] - before(hits)
    b, y = size[node] - a, hits[node] - x
    gain = x * x / a + y * y / b - (hits * hits / size)[node]
    found, starts = np.unique(node, return_index=True)
    if not len(found):
        return found, found, found, gain
    best = np.repeat(np.maximum.reduceat(gain, starts), np.diff([*starts, len(gain)]))
    top = np.flatnonzero(gain == best)
    top = top[np.unique(node[top], return_index=True)[1]]
    return found, position[top], value[last[top]] & ((1 << (middle - low)) - 1), gain[top]


# What is known of a tree's node while it grows. ``feature`` counts the features that vary, -1 marks a leaf.
# The node's rows lie from ``begin`` to ``end``; ``past`` is the last place it looked at in its order of the features.
# From version ``until`` on, the node ``later`` stands in its place.
NODE = np.dtype([("feature", int), ("highest", int), ("gain", float), ("value", float), ("left", int), ("right", int),
                 ("begin", int), ("end", int), ("level", int), ("past", int), ("seed", np.uint64), ("until", int),
                 ("later", int)])
NEVER = np.iinfo(np.int32).max


class GrowingTree:
    """One tree on rows drawn with replacement, for a set of features that can shrink.

    A node draws some features at a time until one can split it. Its order of the features follows
    from its place in the tree alone, so with fewer features most nodes stay as they are, and only those that
    split differently are grown anew. The tree is always the one that would grow from these features.
    """

    def __init__(self, data: Matrix, codes: np.ndarray, preset: ForestPreset, number: int, varied: np.ndarray):
        rng, n = np.random.default_rng([preset.seed, number]), len(data.labels)
        self.data, self.codes, self.preset, self.width = data, codes, preset, len(varied)
        self.weight = np.bincount(rng.integers(n, size=n), minlength=n) if n else np.empty(0, int)
        self.hit, self.rows = (data.labels > 0.5).astype(int), np.flatnonzero(self.weight)
        self.order = np.zeros(len(data.varied), int)
        self.order[varied[rng.permutation(self.width)]] = np.arange(self.width)
        # A node goes through this order in steps of a fixed length; their inverses tell when it comes to a feature.
        steps = np.flatnonzero(np.gcd(np.arange(self.width + 1), self.width) == 1)
        self.inverse = np.array([pow(step, -1, self.width) for step in steps.tolist()], int)
        self.nodes, self.used, self.version = np.zeros(4 * len(self.rows) + 1, NODE), 0, 0
        self.allowed, self.some, self.inner = np.empty(0, int), 0, np.empty(0, int)
        root = np.zeros(1, NODE)
        root["end"], root["seed"] = len(self.rows), rng.integers(1 << 63, size=1, dtype=np.uint64)
        root["value"] = (self.weight * self.hit).sum() / n if n else 0.0
        self._add(root)

    def use(self, columns: np.ndarray) -> None:
        """Make the next version of the tree, from these columns only: at first any, then some of those before."""
        allowed = np.flatnonzero(np.isin(self.data.varied, columns))
        root = math.sqrt if self.preset.max_features == "sqrt" else lambda count: math.log2(max(2, count))
        some, before = max(1, int(root(len(columns)))), self.some
        gone, self.allowed, self.some = np.setdiff1d(self.allowed, allowed), allowed, some
        if not before:
            self._grow(np.zeros(1, int))
        else:
            self.version += 1
            looked = self._places(self.nodes["seed"][self.inner], gone) <= self.nodes["past"][self.inner][:, None]
            self._renew(self.inner[looked.any(axis=1)] if some == before else self.inner)

    def _add(self, nodes: np.ndarray) -> np.ndarray:
        added = np.arange(self.used, self.used + len(nodes))
        self.used += len(nodes)
        if self.used > len(self.nodes):
            self.nodes = np.concatenate([self.nodes, np.zeros(self.used, NODE)])
        nodes["feature"], nodes["left"], nodes["right"], nodes["until"] = -1, added, added, NEVER
        self.nodes[added] = nodes
        return added

    def _places(self, seed: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Place of each feature in the order of each node."""
        first = (seed % np.uint64(max(1, self.width))).astype(int)
        inverse = self.inverse[(seed >> np.uint64(32)).astype(int) % max(1, len(self.inverse))]
        return (self.order[features] - first[:, None]) * inverse[:, None] % max(1, self.width)

    def _rows_of(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every row of the nodes: which node, and where the row is listed."""
        size = nodes["end"] - nodes["begin"]
        return (np.repeat(np.arange(len(nodes)), size),
                np.arange(size.sum()) + np.repeat(nodes["begin"] - np.cumsum(size) + size, size))

    def _look(self, nodes: np.ndarray) -> np.ndarray:
        """The same nodes with the best split that each can have now.

        It is the best of the first group of features that has one. Nodes that go on without a split
        look at twice as many groups each time.
        """
        nodes, count = nodes.copy(), len(self.allowed)
        nodes["feature"], nodes["past"] = -1, -1
        todo, tried, some, groups = np.arange(len(nodes)), 0, min(self.some, count), 1
        while len(todo) and tried < count:
            groups = min(groups, -((tried - count) // some))
            places = self._places(nodes["seed"][todo], self.allowed)
            places += self.width * (places <= nodes["past"][todo][:, None])
            drawn = min(groups * some, count)
            group = np.argpartition(places, drawn - 1, axis=1)[:, :drawn]
            first = np.arange(len(todo))[:, None]
            group = group[first, np.argsort(places[first, group], axis=1)]
            # The last group is filled up with a feature that was tried before.
            group = group[:, np.minimum(np.arange(groups * some), drawn - 1)]
            last = places[first, group[:, some - 1::some]]
            group = self.allowed[group].reshape(-1, some)
            at, listed = self._rows_of(np.repeat(nodes[todo], groups))
            rows = self.rows[listed]
            weight, hit = self.weight[rows], self.hit[rows]
            split, position, highest, gain = _best_splits(
                np.take(self.codes, rows[:, None] * self.codes.shape[1] + group[at]), group, at, weight, hit,
                np.bincount(at, weight, len(group)).astype(int), np.bincount(at, weight * hit, len(group)).astype(int))
            done, earliest = np.unique(split // groups, return_index=True)
            split, which = split[earliest], todo[done]
            nodes["past"][todo] = last[:, -1]
            nodes["past"][which] = last[done, split % groups]
            nodes["feature"][which], nodes["highest"][which] = group[split, position[earliest]], highest[earliest]
            nodes["gain"][which] = np.maximum(gain[earliest], 0.0)
            todo, tried, groups = np.delete(todo, done), tried + groups * some, 2 * groups
        return nodes

    def _split(self, number: np.ndarray, looked: np.ndarray) -> np.ndarray:
        """Store the splits that were found; returns the new nodes below."""
        number, looked = number[looked["feature"] >= 0], looked[looked["feature"] >= 0]
        at, listed = self._rows_of(looked)
        rows = self.rows[listed]
        side = 2 * at + (self.codes[rows, looked["feature"][at]] > looked["highest"][at])
        self.rows[listed] = rows[np.argsort(side, kind="stable")]
        below, count = np.repeat(looked, 2), 2 * len(looked)
        middle = looked["begin"] + np.bincount(side, minlength=count)[::2]
        below["end"][::2], below["begin"][1::2] = middle, middle
        below["level"] += 1
        below["gain"] = 0.0
        below["seed"] = _mixed(below["seed"] + np.tile(np.array([1, 2], np.uint64), len(looked)))
        weight = self.weight[rows]
        below["value"] = np.bincount(side, weight * self.hit[rows], count) / np.bincount(side, weight, count)
        added = self._add(below)
        for name in ("feature", "highest", "gain", "past"):
            self.nodes[name][number] = looked[name]
        self.nodes["left"][number], self.nodes["right"][number] = added[::2], added[1::2]
        self.inner = np.append(self.inner, number)
        return added

    def _grow(self, number: np.ndarray) -> None:
        """Split the nodes and all below them, a level at a time, until leaves hold one label."""
        while len(number):
            nodes = self.nodes[number]
            is_open = (nodes["value"] > 0) & (nodes["value"] < 1)
            if self.preset.depth is not None:
                is_open &= nodes["level"] < self.preset.depth
            number = self._split(number[is_open], self._look(nodes[is_open]))

    def _renew(self, number: np.ndarray) -> None:
        """Grow those nodes anew that split differently now; what lay below them is left to earlier versions."""
        nodes = self.nodes[number]
        looked = self._look(nodes)
        self.nodes["past"][number] = looked["past"]
        differs = (looked["feature"] != nodes["feature"]) | (looked["highest"] != nodes["highest"])
        number, looked = number[differs], looked[differs]
        order = np.lexsort((looked["level"], looked["begin"]))
        number, looked = number[order], looked[order]
        # Only the highest of nodes that lie below each other.
        top = looked["begin"] >= np.append(0, np.maximum.accumulate(looked["end"])[:-1])[:len(looked)]
        number, looked = number[top], looked[top]
        if len(number):
            inner = self.nodes[self.inner]
            over = np.searchsorted(looked["begin"], inner["begin"], side="right") - 1
            self.inner = self.inner[(over < 0) | (inner["end"] > looked["end"][over])]
            added = self._add(looked.copy())
            self.nodes["gain"][added] = 0.0
            self.nodes["until"][number], self.nodes["later"][number] = self.version, added
            self._grow(self._split(added, looked))

    def trees(self) -> Trees:
        """All nodes, with the versions that they belong to."""
        nodes, data = self.nodes[:self.used], self.data
        splits, feature, threshold = nodes["feature"] >= 0, np.zeros(self.used, np.int32), np.full(self.used, math.inf)
        found = nodes[splits]
        feature[splits] = data.varied[found["feature"]]
        threshold[splits] = data.thresholds[data.starts[found["feature"]] + found["highest"]]
        whole = lambda name: nodes[name].astype(np.int32)
        return Trees(feature, threshold, whole("left"), whole("right"), nodes["value"].copy(), nodes["gain"].copy(),
                     np.zeros(1, np.int32), int(nodes["level"].max()), until=whole("until"), later=whole("later"))


def fit_forest(data: Matrix, preset: ForestPreset, columns: np.ndarray | None = None, first: int = 0,
               last: int | None = None) -> Trees:
    """Trees ``first`` to ``last`` of a forest; each has its own seed, so blocks can be fitted apart.

    ``columns`` limits the features. Rows are drawn with replacement per tree.
    """
    columns = np.arange(data.width) if columns is None else columns
    return _forest(data, preset, [columns], np.flatnonzero(np.isin(data.varied, columns)), first, last)


def fit_forest_versions(data: Matrix, preset: ForestPreset, columns: list[np.ndarray], first: int = 0,
                        last: int | None = None) -> Trees:
    """Forests for several sets of columns, each a part of the one before.

    What a tree has in common with its version before is neither grown nor kept twice. The forest for
    a set does not depend on the sets that come before it.
    """
    return _forest(data, preset, columns, np.arange(len(data.varied)), first, last)


def _forest(data: Matrix, preset: ForestPreset, columns: list[np.ndarray], varied: np.ndarray, first: int,
            last: int | None) -> Trees:
    codes, grown = _codes(data), []
    for number in range(first, preset.trees if last is None else last):
        tree = GrowingTree(data, codes, preset, number, varied)
        for chosen in columns:
            tree.use(chosen)
        grown.append(tree.trees())
    return joined(grown)


def fit_boosted_trees(data: Matrix, preset: BoostPreset) -> Trees:
    """Second-order logistic boosting; each tree sees a share of the columns."""
    rng, trees = np.random.default_rng(preset.seed), Trees(link="logistic")
    some = max(1, round(preset.column_share * data.width))
    margin = np.zeros(len(data.labels))
    for _ in range(preset.trees):
        chance = 1 / (1 + np.exp(-margin))
        weight = np.maximum(chance * (1 - chance), 1e-16)
        drawn = np.flatnonzero(np.isin(data.varied, rng.permutation(data.width)[:some]))
        margin += grow(trees, data, (data.labels - chance) / weight, weight, preset.depth,
                       lambda: [drawn] if len(drawn) else [], preset.penalty, preset.min_child_weight,
                       2 * preset.min_split_loss, preset.rate)
    return trees.packed()


def fit_stumps(data: Matrix, preset: StumpPreset) -> Trees:
    """Discrete AdaBoost with depth-one trees; the model gives the weighted share of votes for 1.

    Stops when a stump fits the weighted rows perfectly, or when none beats
    chance, as all later rounds would repeat it.
    """
    trees, shares = Trees(link="sum"), []
    weight = np.full(len(data.labels), 1 / max(1, len(data.labels)))
    for _ in range(preset.rounds):
        start = len(trees.value)
        voted = grow(trees, data, data.labels, weight, 1, lambda: [np.arange(len(data.varied))]) > 0.5
        wrong = voted != (data.labels > 0.5)
        error = float(weight[wrong].sum() / weight.sum()) if len(weight) else 0.0
        share = 1.0 if error <= 0 else math.log((1 - error) / error) if error < 0.5 else 0.0
        shares += [share] * (len(trees.value) - start)
        if error <= 0 or share <= 0:
            break
        weight = weight * np.where(wrong, math.exp(share), 1.0)
        weight = np.maximum(weight / weight.sum(), 1e-300)
    model = trees.packed()
    total = float(np.array(shares)[model.roots].sum())
    votes = (model.value > 0.5).astype(float)
    model.value = votes * (np.array(shares) / total) if total > 0 else votes / len(model.roots)
    return model
