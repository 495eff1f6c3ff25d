"""A small causal self-attention language model over subword ids, in numpy.

The most frequent subwords are classes of their own; the others share two, one for those that open
a word and one for those that go on with it. Attention predicts the next class, and the subword
within its class follows from counts over the whole corpus.

The next class is predicted in two steps, first its group and then its member within the group, so
that a place costs two short rows of outputs instead of one as long as the list of classes.
"""

from __future__ import annotations

import numpy as np

WINDOW, CONTEXT = 16, 4  # ids in a window; those a later window repeats before it scores
GROUPS = MEMBERS = 32
CLASSES, DIM, HIDDEN = GROUPS * MEMBERS, 16, 32
LARGEST = np.float32(60)  # no exponent goes beyond it, so that sums stay finite
WINDOWS_AT_ONCE = 256  # in a training step and in scoring


def _bound(z: np.ndarray) -> None:
    """Take down to ``LARGEST`` what is above it."""
    if z.max(initial=0) > LARGEST:
        np.minimum(z, LARGEST, out=z)


def _row_sums(z: np.ndarray) -> np.ndarray:
    """Sums over the last axis, as a product with ones, which is faster for short rows."""
    return (z.reshape(-1, z.shape[-1]) @ np.ones((z.shape[-1], 1), np.float32)).reshape(*z.shape[:-1], 1)


class AttentionModel:
    """``counts`` are corpus counts by subword id, ``opens`` marks ids that open a word."""

    def __init__(self, counts: np.ndarray, opens: np.ndarray, end_id: int, seed: int = 3):
        own = np.argsort(-counts, kind="stable")[: CLASSES - 3]
        of = np.where(opens, CLASSES - 1, CLASSES - 2)
        of[own] = np.arange(len(own))
        of[end_id] = CLASSES - 3
        self.of = of.astype(np.uint16)
        self.end = np.uint16(CLASSES - 3)
        smoothed = counts + 1.0
        within = np.bincount(of, weights=smoothed, minlength=CLASSES)
        self.log_within = np.log(smoothed / within[of]).astype(np.float32)
        draw = np.random.default_rng(seed)
        shapes = {
            "embed": (CLASSES, DIM), "place": (WINDOW, DIM), "qkv": (DIM, 3 * DIM), "w1": (DIM, HIDDEN),
            "w2": (HIDDEN, DIM), "group": (DIM, GROUPS), "member": (GROUPS, DIM, MEMBERS),
        }
        self.weights = {
            n: (draw.standard_normal(s) * (0.3 if n == "embed" else s[-2] ** -0.5 / 2)).astype(np.float32)
            for n, s in shapes.items()
        }
        share = (within / within.sum() + 1e-9).reshape(GROUPS, MEMBERS)
        self.weights["group_bias"] = np.log(share.sum(axis=1)).astype(np.float32)
        self.weights["member_bias"] = np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32)
        self._mask = np.tri(WINDOW, dtype=np.float32)

    def _attend(self, x: np.ndarray) -> dict[str, np.ndarray]:
        """The state of the network at every place of the windows ``x``; ``h2`` is the last."""
        w = self.weights
        h = w["embed"].take(x, axis=0)
        h += w["place"]
        q, k, v = np.split((h.reshape(-1, DIM) @ w["qkv"]).reshape(*x.shape, 3 * DIM), 3, axis=2)
        a = q @ k.transpose(0, 2, 1)
        _bound(a)
        np.exp(a, out=a)
        a *= self._mask
        a /= _row_sums(a) + np.float32(1e-30)
        h1 = (h + a @ v).reshape(-1, DIM)
        r = h1 @ w["w1"]
        r *= r > 0
        h2 = np.ones((len(h1), DIM + 1), np.float32)
        np.add(h1, r @ w["w2"], out=h2[:, :DIM])
        return {"h": h, "q": q, "k": k, "v": v, "a": a, "h1": h1, "r": r, "h2": h2}

    def _outputs(self) -> tuple[np.ndarray, np.ndarray]:
        """Weights of groups and of members, each with its biases as a last row."""
        w = self.weights
        return (
            np.concatenate([w["group"], w["group_bias"][None]]),
            np.concatenate([w["member"], w["member_bias"][:, None]], axis=1),
        )

    def _predict(self, h2: np.ndarray, target: np.ndarray):
        """What speaks for each group, and for each member of each target's group.

        The latter come in the order of the targets' groups: also returns that order and where
        each group begins in it.
        """
        group, member = self._outputs()
        of = (target // MEMBERS).astype(np.uint8)
        order = np.argsort(of, kind="stable")
        edges = np.searchsorted(of[order], np.arange(GROUPS + 1))
        sorted_h2 = h2.take(order, axis=0)
        groups, members = h2 @ group, np.empty((len(h2), MEMBERS), np.float32)
        for g in np.flatnonzero(np.diff(edges)):
            some = slice(edges[g], edges[g + 1])
            np.matmul(sorted_h2[some], member[g], out=members[some])
        _bound(groups)
        _bound(members)
        return groups, members, order, edges

    def _log_likelihoods(self, h2: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of each class of ``target``, given its row of ``h2``."""
        groups, members, order, _ = self._predict(h2, target)
        every = np.arange(len(target))
        found = groups[every, target // MEMBERS]
        found -= np.log(_row_sums(np.exp(groups, out=groups)))[:, 0]
        inside = members[every, target[order] % MEMBERS]
        inside -= np.log(_row_sums(np.exp(members, out=members)))[:, 0]
        found[order] += inside
        return found

    def log_probabilities(self, x: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of the class ``target`` after each place of the windows ``x``."""
        return self._log_likelihoods(self._attend(x)["h2"], target.ravel()).reshape(target.shape)

    def gradients(self, x: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log probability of ``target`` by each weight."""
        w, s, flat = self.weights, self._attend(x), target.ravel()
        dgroups, dmembers, order, edges = self._predict(s["h2"], flat)
        every, share = np.arange(len(flat)), np.float32(1 / len(flat))
        for d, hit in ((dgroups, flat // MEMBERS), (dmembers, flat[order] % MEMBERS)):
            np.exp(d, out=d)
            d *= share / _row_sums(d)
            d[every, hit] -= share
        by_group, by_member = s["h2"].T @ dgroups, np.zeros((GROUPS, DIM + 1, MEMBERS), np.float32)
        sorted_h2, back = s["h2"].take(order, axis=0), np.empty((len(flat), DIM), np.float32)
        for i in np.flatnonzero(np.diff(edges)):
            some = slice(edges[i], edges[i + 1])
            np.matmul(sorted_h2[some].T, dmembers[some], out=by_member[i])
            np.matmul(dmembers[some], w["member"][i].T, out=back[some])
        g = {"group": by_group[:-1], "group_bias": by_group[-1]}
        g["member"], g["member_bias"] = by_member[:, :-1], by_member[:, -1]
        place = np.empty_like(order)
        place[order] = every
        dh2 = dgroups @ w["group"].T
        dh2 += back.take(place, axis=0)
        dr = dh2 @ w["w2"].T
        dr *= s["r"] > 0
        g["w2"], g["w1"] = s["r"].T @ dh2, s["h1"].T @ dr
        dh = (dh2 + dr @ w["w1"].T).reshape(s["h"].shape)
        da = dh @ s["v"].transpose(0, 2, 1)
        dqkv = np.empty((*x.shape, 3 * DIM), np.float32)
        np.matmul(s["a"].transpose(0, 2, 1), dh, out=dqkv[..., 2 * DIM :])
        da -= _row_sums(da * s["a"])
        da *= s["a"]
        np.matmul(da, s["k"], out=dqkv[..., :DIM])
        np.matmul(da.transpose(0, 2, 1), s["q"], out=dqkv[..., DIM : 2 * DIM])
        dqkv = dqkv.reshape(-1, 3 * DIM)
        g["qkv"] = s["h"].reshape(-1, DIM).T @ dqkv
        dh += (dqkv @ w["qkv"].T).reshape(dh.shape)
        g["place"] = dh.sum(axis=0)
        g["embed"] = np.zeros_like(w["embed"])
        by_class = np.argsort(x, axis=None, kind="stable")
        sorted_x = x.ravel()[by_class]
        starts = np.flatnonzero(np.diff(sorted_x, prepend=sorted_x[0] + 1))
        g["embed"][sorted_x[starts]] = np.add.reduceat(dh.reshape(-1, DIM).take(by_class, axis=0), starts)
        return g

    def train(self, classes: np.ndarray, rate: float) -> int:
        """One pass of Adam over all windows of ``classes``, documents that each follow an end.

        Returns the number of windows.
        """
        stream = np.tile(classes, -(-2 * WINDOW // len(classes)))
        begin = np.minimum(np.arange(0, max(1, len(classes) - 1), WINDOW), len(stream) - 1 - WINDOW)
        order = np.random.default_rng(11).permutation(begin)
        first = {n: np.zeros_like(w) for n, w in self.weights.items()}
        second = {n: np.zeros_like(w) for n, w in self.weights.items()}
        for step, a in enumerate(range(0, len(order), WINDOWS_AT_ONCE), 1):
            at = order[a : a + WINDOWS_AT_ONCE, None] + np.arange(WINDOW)
            size = np.float32(rate * (1 - 0.98**step) ** 0.5 / (1 - 0.9**step))
            for n, g in self.gradients(stream[at], stream[at + 1]).items():
                first[n] += np.float32(0.1) * (g - first[n])
                second[n] += np.float32(0.02) * (g * g - second[n])
                self.weights[n] -= size * first[n] / (np.sqrt(second[n]) + np.float32(1e-8))
        return len(begin)

    def flat_weights(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_weights(self, flat: np.ndarray) -> None:
        """Take over weights as ``flat_weights`` gives them."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        parts = np.split(flat.astype(np.float32), ends[:-1])
        self.weights = {n: part.reshape(w.shape) for (n, w), part in zip(self.weights.items(), parts)}

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of every class of the documents, an end after each.

        Windows overlap by ``CONTEXT`` classes, which only the earlier one scores.
        """
        lengths = np.array([len(d) + 1 for d in documents])
        counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // (WINDOW - CONTEXT)))
        owner = np.repeat(np.arange(len(documents)), counts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = nth * (WINDOW - CONTEXT)
        target = np.concatenate([part for d in documents for part in (d, [self.end])]).astype(np.uint16)
        source = np.append(self.end, target[:-1])  # each end also opens the next document
        offset = np.cumsum(lengths) - lengths
        scores = np.zeros(len(target), np.float32)
        for a in range(0, len(owner), WINDOWS_AT_ONCE):
            some = slice(a, a + WINDOWS_AT_ONCE)
            place = begin[some, None] + np.arange(WINDOW)
            inside = place < lengths[owner[some], None]
            inside[:, :CONTEXT] &= nth[some, None] == 0
            at = np.minimum(offset[owner[some], None] + place, len(target) - 1)
            h2 = self._attend(source[at])["h2"][inside.ravel()]
            scores[at[inside]] = self._log_likelihoods(h2, target[at[inside]])
        return scores
