"""Interpolated modified Kneser-Ney models, stored as sorted arrays of sequence hashes.

Symbols are 64-bit numbers (code points or word hashes).  A sequence's hash is
the sum of its symbols times one odd multiplier per place, counted from the last
symbol back, so the hashes of all orders come from a few array operations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

PLACES = np.random.default_rng(1).integers(0, 1 << 62, 8, np.uint64) * np.uint64(2) + np.uint64(1)
ESTIMATES = "order int, gram long, context long, suffix long, probability double, left_over double"


def sequence_hashes(symbols: np.ndarray, order: int) -> list[np.ndarray]:
    """By length up to ``order``, the hash of the sequence ending at each symbol from place ``order - 2`` on.

    ``symbols`` starts with ``order - 1`` padding symbols; the first hash only serves as a context.
    """
    ends = np.arange(order - 2, len(symbols))
    hashes = [np.zeros(len(ends), np.uint64)]
    for back in range(order):
        at = ends - back
        hashes.append(hashes[-1] + np.where(at >= 0, symbols[np.maximum(at, 0)], np.uint64(0)) * PLACES[back])
    return hashes


def discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off each count: three amounts, for counts of one, two and more."""
    n1, n2, n3, n4 = (max(1, (counts == k).sum()) for k in (1, 2, 3, 4))
    share = n1 / (n1 + 2 * n2)
    amounts = np.clip([1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], 0.1, [0.95, 1.9, 2.85])
    return np.minimum(amounts[np.minimum(counts, 3) - 1], counts)


def estimate(texts: list[np.ndarray], order: int) -> pd.DataFrame:
    """Estimates from padded symbol arrays.

    One row per sequence: its hash, the hashes of its context (all but the last
    symbol) and its suffix (all but the first), its discounted probability and
    the weight its context leaves to the suffix.
    """
    hashes = [sequence_hashes(symbols, order) for symbols in texts]
    ends = [np.concatenate([h[k][1:] for h in hashes]) for k in range(order + 1)]
    before = [np.concatenate([h[k][:-1] for h in hashes]) for k in range(order + 1)]
    tables = []
    _, first, counts = np.unique(ends[order], return_index=True, return_counts=True)
    for length in range(order, 0, -1):
        table = pd.DataFrame({"order": length, "gram": ends[length][first], "context": before[length - 1][first],
                              "suffix": ends[length - 1][first]})
        taken = discounts(counts)
        total = pd.Series(counts).groupby(table["context"]).transform("sum")
        table["probability"] = (counts - taken) / total
        table["left_over"] = pd.Series(taken).groupby(table["context"]).transform("sum") / total
        tables.append(table)
        # A shorter sequence counts the different symbols seen before it.
        _, places, counts = np.unique(ends[length - 1][first], return_index=True, return_counts=True)
        first = first[places]
    return pd.concat(tables).astype({name: "int64" for name in ("gram", "context", "suffix")})


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class BackoffModels:
    """Several models over the same symbols, as sorted hash arrays with one column per model."""

    def __init__(self, estimates: dict[str, pd.DataFrame], order: int):
        self.names, self.order = sorted(estimates), order
        estimates = {name: table.astype({key: "uint64" for key in ("gram", "context", "suffix")})
                     for name, table in estimates.items()}
        self.grams, self.scores, self.contexts, self.weights = [], [], [], []
        symbols = 1 + max(len(t[t["order"] == 1]) for t in estimates.values())
        lower = np.full((1, len(self.names)), 1 / symbols)
        lower_keys = np.zeros(1, np.uint64)
        for length in range(1, order + 1):
            tables = [estimates[name][estimates[name]["order"] == length] for name in self.names]
            every = pd.concat(tables).drop_duplicates("gram").sort_values("gram")
            grams, contexts = every["gram"].to_numpy(), np.unique(every["context"].to_numpy())
            weights = np.ones((len(contexts), len(tables)))
            direct = np.zeros((len(grams), len(tables)))
            for column, table in enumerate(tables):
                weights[_find(contexts, table["context"].to_numpy())[0], column] = table["left_over"]
                direct[_find(grams, table["gram"].to_numpy())[0], column] = table["probability"]
            suffix = _find(lower_keys, every["suffix"].to_numpy())[0]
            lower = direct + weights[_find(contexts, every["context"].to_numpy())[0]] * lower[suffix]
            lower_keys = grams
            self.grams.append(grams)
            self.scores.append(np.log(np.maximum(lower, 1e-12)).astype(np.float32))
            self.contexts.append(contexts)
            self.weights.append(np.log(np.maximum(weights, 1e-12)).astype(np.float32))
        self.unseen = np.float32(-np.log(symbols))

    def _log_probabilities(self, hashes: list[np.ndarray], order: int, ends: np.ndarray) -> np.ndarray:
        if order == 0:
            return np.full((len(ends), len(self.names)), self.unseen, np.float32)
        at, known = _find(self.grams[order - 1], hashes[order][ends])
        found = self.scores[order - 1][at]
        if not known.all():
            rest = ends[~known]
            context, seen = _find(self.contexts[order - 1], hashes[order - 1][rest - 1])
            found[~known] = (self._log_probabilities(hashes, order - 1, rest)
                             + np.where(seen[:, None], self.weights[order - 1][context], 0))
        return found

    def log_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Natural log probability of each symbol after the padding, one column per model."""
        hashes = sequence_hashes(symbols, self.order)
        return self._log_probabilities(hashes, self.order, np.arange(1, len(hashes[0])))
