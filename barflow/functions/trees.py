"""Regression forests as flat node arrays: scoring, recursive rollout and an
exact CART fitter.

These are per-group helpers. Spark partitions the work by model (scoring and
rollout) or by symbol and block of trees (fitting); each call here sees one
symbol's series, which the trading calendar bounds.

A forest is stored one row per node, as in the ``forest_nodes`` layout: at an
inner node go to ``left_node`` when ``x[feature] <= threshold``, else to
``right_node``; a leaf carries ``value``. Trees are scored together, vectorised
over trees (and over samples when there are many).
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd


@dataclass
class Forest:
    """A forest as global node arrays; ``roots`` holds each tree's root index."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    def leaf_range(self) -> tuple[float, float]:
        leaves = self.value[self.feature < 0]
        return float(np.min(leaves)), float(np.max(leaves))

    @cached_property
    def levels(self) -> tuple[int, np.ndarray, np.ndarray] | None:
        """For whole forests: the most steps from a root to a leaf, the feature that each node asks for (a leaf asks for the
        first), and both children of each node, right before left, where a leaf leads to itself.

        None where a walk may fail: a node is broken, a leaf has no finite value, or nodes lead back to each other.
        """
        inner = self.feature >= 0
        if not self.n_trees or (self.roots < 0).any() or not np.isfinite(self.value[~inner]).all():
            return None
        depth, at = 0, self.roots[inner[self.roots]]
        while len(at):
            depth, at = depth + 1, np.unique(np.concatenate([self.left[at], self.right[at]]))
            at = at[inner[at]]
            if depth > len(inner):
                return None
        return depth, np.where(inner, self.feature, 0), np.stack([self.right, self.left], axis=1).ravel()


BROKEN = -2  # an inner node that cannot be followed: no threshold or a missing child


def forest_from_nodes(nodes: pd.DataFrame) -> Forest:
    """Build a :class:`Forest` from rows with tree, node, feature, threshold,
    left_node, right_node and value (leaves have NULL feature).

    Stored rows may be incomplete. An inner node without a threshold, or whose
    child is NULL or absent, is marked broken; a walk that reaches it, or a
    leaf without a value, gives NULL for that tree.
    """
    nodes = nodes.drop_duplicates(subset=["tree", "node"]).sort_values(["tree", "node"])
    tree = nodes["tree"].to_numpy(dtype=np.int64)
    node = nodes["node"].to_numpy(dtype=np.int64)
    total = len(nodes)
    # Global index of each (tree, node) row, and a lookup for children.
    key = {(t, n): i for i, (t, n) in enumerate(zip(tree.tolist(), node.tolist()))}
    feat = nodes["feature"].to_numpy(dtype="float64", na_value=np.nan)
    thr = nodes["threshold"].to_numpy(dtype="float64", na_value=np.nan)
    lft = nodes["left_node"].to_numpy(dtype="float64", na_value=np.nan)
    rgt = nodes["right_node"].to_numpy(dtype="float64", na_value=np.nan)
    value = nodes["value"].to_numpy(dtype="float64", na_value=np.nan)
    feature = np.full(total, -1, dtype=np.int64)
    left = np.arange(total, dtype=np.int64)
    right = np.arange(total, dtype=np.int64)
    for i in np.flatnonzero(~np.isnan(feat)):
        li = key.get((int(tree[i]), int(lft[i]))) if not np.isnan(lft[i]) else None
        ri = key.get((int(tree[i]), int(rgt[i]))) if not np.isnan(rgt[i]) else None
        if li is None or ri is None or np.isnan(thr[i]) or feat[i] < 0:
            feature[i] = BROKEN
        else:
            feature[i], left[i], right[i] = int(feat[i]), li, ri
    roots = np.array([key[(t, 0)] if (t, 0) in key else -1 for t in np.unique(tree).tolist()], dtype=np.int64)
    value = np.where(feature == BROKEN, np.nan, value)
    return Forest(feature, np.nan_to_num(thr), left, right, value, roots)


def _predict_whole(forest: Forest, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What :func:`predict` gives for windows that start at the places ``first`` of ``values``, without missing values.

    The forest must have ``levels``. All walks take as many steps as the longest one, so nothing is checked on the way.
    """
    depth, feature, kids = forest.levels
    at = np.repeat(forest.roots[:, None], len(first), axis=1)
    for _ in range(depth):
        asked = feature.take(at)
        asked += first
        go_left = values.take(asked) <= forest.threshold.take(at)
        at += at
        at += go_left
        at = kids.take(at)
    return np.ascontiguousarray(forest.value.take(at).T).mean(axis=1)


def predict(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Mean prediction of all trees for each row of ``x`` (shape m by L); NaN
    when some tree's walk cannot reach a leaf with a value or asks for a value that is NaN."""
    x = np.atleast_2d(np.asarray(x, dtype="float64"))
    m = x.shape[0]
    if forest.levels is not None and forest.feature.max() < x.shape[1] and not np.isnan(x).any():
        return _predict_whole(forest, x.ravel(), np.arange(m) * x.shape[1])
    if (forest.roots < 0).any() or len(forest.roots) == 0:
        return np.full(m, np.nan)
    idx = np.broadcast_to(forest.roots, (m, forest.n_trees)).copy()
    rows, broken = np.arange(m)[:, None], np.zeros((m, forest.n_trees), bool)
    for _ in range(len(forest.feature) + 1):
        f = forest.feature[idx]
        inner = f >= 0
        if not inner.any():
            break
        if x.shape[1]:
            broken |= f >= x.shape[1]  # the node asks for a value that the window lacks
            asked = x[rows, np.where(inner & ~broken, f, 0)]
            broken |= inner & np.isnan(asked)
            go_left = asked <= forest.threshold[idx]
        else:
            go_left = np.ones_like(inner)
        nxt = np.where(go_left, forest.left[idx], forest.right[idx])
        idx = np.where(inner, nxt, idx)
    else:
        return np.full(m, np.nan)
    out = forest.value[idx]
    out = np.where((forest.feature[idx] >= 0) | broken, np.nan, out)
    return out.mean(axis=1)


def rollouts(forest: Forest, seeds: np.ndarray, steps: int, ends: np.ndarray | None = None) -> np.ndarray:
    """Recursive forecasts from many windows at once: predict, drop the oldest value, append the prediction.

    Returns one row of ``steps`` predictions for each row of ``seeds``. A row stops after ``ends`` steps, if given, and
    holds NaN from there on. A prediction that is NaN counts as missing in later windows.
    """
    m, look_back = seeds.shape
    ends = np.full(m, steps) if ends is None else ends
    path = np.full((m, look_back + steps), np.nan)
    path[:, :look_back] = np.where(np.isnan(seeds), np.inf, seeds)  # a value, not a missing one: no threshold reaches it
    whole = forest.levels is not None and forest.feature.max() < look_back  # then no prediction is NaN
    for k in range(steps):
        own = np.flatnonzero(ends > k)
        if not len(own):
            break
        path[own, look_back + k] = (_predict_whole(forest, path.ravel(), own * path.shape[1] + k) if whole
                                    else predict(forest, path[own, k:k + look_back]))
    return path[:, look_back:]


def rollout(forest: Forest, seed: np.ndarray, steps: int) -> np.ndarray:
    """The recursive forecast from one window, as :func:`rollouts` gives it.

    One window walks each tree by itself, which takes far less time than array operations on a few numbers.
    """
    path = np.asarray(seed, dtype="float64")
    look_back = len(path)
    if not look_back or not forest.n_trees or (forest.roots < 0).any():
        return rollouts(forest, path[None, :], steps)[0]
    path = np.where(np.isnan(path), np.inf, path).tolist()
    feature, threshold, left, right, value = (a.tolist() for a in (forest.feature, forest.threshold, forest.left, forest.right, forest.value))
    roots, most = forest.roots.tolist(), len(feature)
    found = np.empty((1, len(roots)))
    for k in range(steps):
        for t, at in enumerate(roots):
            walked, f = 0, feature[at]
            while f >= 0:
                asked = path[k + f] if f < look_back else math.nan
                if asked != asked or walked > most:  # a missing value, or nodes that lead back to each other
                    break
                at = left[at] if asked <= threshold[at] else right[at]
                walked, f = walked + 1, feature[at]
            found[0, t] = value[at] if f < 0 else math.nan
        path.append(float(found.mean(axis=1)[0]))
    return np.array(path[look_back:])


def windows(z: np.ndarray, look_back: int) -> tuple[np.ndarray, np.ndarray]:
    """Samples of a scaled series: rows of the previous L values, and labels."""
    m = len(z) - look_back
    if m <= 0:
        return np.empty((0, look_back)), np.empty(0)
    x = np.lib.stride_tricks.sliding_window_view(z, look_back)[:m]
    return np.ascontiguousarray(x), z[look_back:].copy()


def tree_seed(seed: int, key: str, tree: int) -> np.random.SeedSequence:
    """Stable per-tree random stream from the seed, the key (symbol) and the tree number."""
    return np.random.SeedSequence([seed, zlib.crc32(key.encode("utf-8")), tree])


# Relative difference below which two split scores count as equal.
TIE_TOLERANCE = 1e-12
CELLS = 2**15  # values that are sorted and summed at once, to stay in the processor's cache


def bootstrap_counts(n: int, rng: np.random.Generator) -> np.ndarray:
    """How often each of ``n`` rows is drawn when ``n`` are drawn with replacement."""
    return np.bincount(rng.integers(0, n, n), minlength=n)


def fit_tree(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, bootstrap: bool = True):
    """One exact regression tree: bootstrap resample, squared-error splits over
    every feature, midpoints between distinct values, no depth limit.

    Returns node arrays (feature, threshold, left, right, value) with the root
    at 0; leaves have feature -1.
    """
    return grow_tree(x, y, bootstrap_counts(len(x), rng) if bootstrap else np.ones(len(x), dtype=np.int64))


def resample_counts(ids: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often a tree draws each row: Poisson counts with mean 1 that depend on the row's id alone."""
    key = np.random.SeedSequence([seed, tree]).generate_state(1, np.uint64)
    h = ids.astype(np.int64).view(np.uint64) ^ key
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    at_most = np.cumsum(np.exp(-1.0) / np.cumprod(np.r_[1.0, np.arange(1.0, 16.0)]))
    return np.searchsorted(at_most, (h >> np.uint64(11)) / 2.0**53, side="right")


def _split_scores(keys: np.ndarray, low, pairs: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Gain of a cut after each row but the last, by weight; 0 between equal values.

    ``keys`` (features, nodes, rows) hold a value's rank above the bits of ``low`` and a place in ``pairs`` below; they
    are sorted in place. ``pairs`` hold weights and weighted labels less their node's mean as complex numbers, so that
    one pass adds up both.
    """
    keys.sort(axis=-1)
    sums = pairs.take(keys[..., :-1] & low)
    np.add.accumulate(sums, axis=-1, out=sums)
    left, gain = sums.real.copy(), sums.imag.copy()
    gain *= gain
    gain /= left * (weight[:, None] - left)
    gain *= (keys[..., 1:] ^ keys[..., :-1]) > low
    return gain


def grow_tree(x: np.ndarray, y: np.ndarray, counts: np.ndarray):
    """The tree of :func:`fit_tree` for given rows and how often each is drawn."""
    return grow_trees(x, y, [counts])[0]


def grow_trees(x: np.ndarray, y: np.ndarray, draws: list[np.ndarray]):
    """One tree of :func:`fit_tree` for each array of ``draws``, which says how often the tree draws each row.

    Children have fewer rows than their parent, so nodes are split from the largest size down, and all nodes of one size,
    of all trees, at once. Values are replaced by their ranks. A node's rows stay together in ``rows``, in the order of
    their first feature. Ties go to the lowest feature, then the lowest threshold.
    """
    n_feat, n_trees = x.shape[1], len(draws)
    ranks, values = pd.factorize(np.ravel(x), sort=True)
    ranks = np.where(ranks < 0, len(values) - 1, ranks).reshape(x.shape).T  # nothing is cut off between the top value and NaN
    order = np.argsort(ranks[0], kind="stable")
    rows = [order[counts[order] > 0] for counts in draws]
    w = np.concatenate([counts[own] for counts, own in zip(draws, rows)]).astype("float64")
    sizes = np.array([len(own) for own in rows])
    rows = np.concatenate(rows)
    ys = y[rows]
    bits = max(int(sizes.max()), CELLS).bit_length()
    key = np.uint32 if max(len(values), int(sizes.max())).bit_length() + bits <= 32 else np.uint64
    low, shift = key(2**bits - 1), key(bits)
    ranked = np.ascontiguousarray(ranks).astype(key) << shift

    cap = 2 * len(rows)
    feature, left, tree, start, size = (np.full(cap, -1, dtype=np.int64) for _ in range(5))
    threshold, n_nodes = np.zeros(cap), n_trees
    tree[:n_trees], start[:n_trees], size[:n_trees] = np.arange(n_trees), np.cumsum(sizes) - sizes, sizes
    waiting: dict[int, list[np.ndarray]] = {}

    def wait(nodes: np.ndarray) -> None:
        for s in np.unique(size[nodes]).tolist():
            if s > 1:
                waiting.setdefault(s, []).append(nodes[size[nodes] == s])

    wait(np.arange(n_trees))
    while waiting:
        s = max(waiting)
        same = np.concatenate(waiting.pop(s))
        together = max(1, CELLS // (8 * s))
        for nodes in (same[i:i + together] for i in range(0, len(same), together)):
            labels = ys[start[nodes][:, None] + np.arange(s)]
            nodes = nodes[labels.max(axis=1) > labels.min(axis=1)]
            if not len(nodes):
                continue
            at = start[nodes][:, None] + np.arange(s)
            own, wn, yn = rows[at], w[at], ys[at]
            weight = wn.sum(axis=1)
            mean = (wn * yn).sum(axis=1) / weight
            pairs = (wn + 1j * (wn * (yn - mean[:, None]))).ravel()
            place = np.arange(own.size, dtype=key).reshape(own.shape)
            # No cut gains more than the best one by the labels themselves; a node that reaches it needs no further feature.
            by_label = (np.argsort(np.argsort(yn, axis=1), axis=1).astype(key) << shift) + place
            most = _split_scores(by_label[None], low, pairs, weight)[0].max(axis=1)
            most -= (most + mean * mean) * TIE_TOLERANCE
            gains, left_over, f = np.zeros((n_feat, len(nodes))), np.arange(len(nodes)), 0
            while f < n_feat and len(left_over):
                width = max(1, CELLS // (s * len(left_over)))
                keys = ranked[f:f + width].take(own[left_over].ravel(), axis=1).reshape(-1, len(left_over), s)
                keys += place[left_over]
                found = _split_scores(keys, low, pairs, weight[left_over]).max(axis=-1)
                gains[f:f + width, left_over] = found
                left_over = left_over[~(found.max(axis=0) >= most[left_over])]
                f += width
            # Scores equal up to rounding count as ties. A score is the gain and what the mean alone explains.
            best = gains.max(axis=0)
            floor = best - (best + mean * mean) * TIE_TOLERANCE
            f = np.argmax(gains >= floor, axis=0)
            # Where no cut gains anything, the first feature with different values is cut.
            idle = np.flatnonzero(floor <= 0)
            if len(idle):
                values_of = ranked[:, own[idle]]
                f[idle] = np.argmax(values_of.max(axis=-1) > values_of.min(axis=-1), axis=0)
            cut = ranked[f[:, None], own]
            fine = np.flatnonzero((cut.max(axis=1) > cut.min(axis=1)) & np.isfinite(best))
            if not len(fine):
                continue
            nodes, f, at, cut = nodes[fine], f[fine], at[fine], cut[fine]
            keys = cut + place[fine]
            gain = _split_scores(keys[None], low, pairs, weight[fine])[0]
            last = np.argmax((gain >= floor[fine, None]) & ((keys[:, 1:] ^ keys[:, :-1]) > low), axis=1)
            each = np.arange(len(nodes))
            below = keys[each, last] >> shift
            a, b = values[below], values[keys[each, last + 1] >> shift]
            middle = a / 2.0 + b / 2.0
            source = np.take_along_axis(at, np.argsort(cut >> shift > below[:, None], axis=1, kind="stable"), axis=1)
            rows[at], w[at], ys[at] = rows[source], w[source], ys[source]
            kids = n_nodes + 2 * each
            n_nodes += 2 * len(nodes)
            feature[nodes], left[nodes] = f, kids
            threshold[nodes] = np.where((middle == b) | ~np.isfinite(middle), a, middle)
            tree[kids] = tree[kids + 1] = tree[nodes]
            start[kids], start[kids + 1] = start[nodes], start[nodes] + last + 1
            size[kids], size[kids + 1] = last + 1, s - last - 1
            wait(np.stack([kids, kids + 1], axis=1).ravel())

    leaves = np.flatnonzero(feature[:n_nodes] < 0)
    leaves = leaves[np.argsort(start[leaves])]
    value = np.zeros(n_nodes)
    value[leaves] = np.add.reduceat(w * ys, start[leaves]) / np.add.reduceat(w, start[leaves])
    out = []
    for t in range(n_trees):
        own = np.flatnonzero(tree[:n_nodes] == t)
        inner = feature[own] >= 0
        kids = np.where(inner, np.searchsorted(own, left[own]), -1)
        out.append((feature[own], threshold[own], kids, np.where(inner, kids + 1, -1), value[own]))
    return out


def nullable_int(values: np.ndarray, present: np.ndarray) -> pd.Series:
    return pd.Series(np.where(present, values, 0)).astype("Int32").mask(~present)


def fit_forest(x: np.ndarray, y: np.ndarray, trees, seed: int, key: str,
               bootstrap: bool = True) -> pd.DataFrame:
    """Fit the listed tree numbers and return their nodes in the stored layout
    (tree, node, feature, threshold, left_node, right_node, value)."""
    parts = []
    draws = [bootstrap_counts(len(x), np.random.default_rng(tree_seed(seed, key, int(t)))) if bootstrap
             else np.ones(len(x), dtype=np.int64) for t in trees]
    for t, (f, thr, lft, rgt, val) in zip(trees, grow_trees(x, y, draws) if draws else ()):
        inner = f >= 0
        parts.append(pd.DataFrame({
            "tree": np.full(len(f), int(t), dtype=np.int32),
            "node": np.arange(len(f), dtype=np.int32),
            "feature": nullable_int(f, inner),
            "threshold": np.where(inner, thr, np.nan),
            "left_node": nullable_int(lft, inner),
            "right_node": nullable_int(rgt, inner),
            "value": np.where(inner, np.nan, val),
        }))
    if not parts:
        return pd.DataFrame(columns=["tree", "node", "feature", "threshold", "left_node", "right_node", "value"])
    return pd.concat(parts, ignore_index=True)
