"""A small causal self-attention language model over subword ids, in numpy.

The next token is drawn from a mixture of ``K`` distributions over the vocabulary. Their
weights come from one layer of causal self-attention over the tokens before it. A text is
read in overlapping windows: each scores ``STEP`` new tokens with the ``STEP`` before
them as further context, so every token is scored once.
"""

from __future__ import annotations

import numpy as np

STEP = 16
#: Windows that are worked on together, so that they stay in the processor's cache.
TOGETHER = 64
#: Logits are kept within this distance of 0, where their exponentials are finite.
LIMIT = np.float32(40)
#: The learned tables. Per token: query, key, attended value, own value, emission.
TABLES = ("query", "key", "value", "own", "emit")


def new_model(counts: np.ndarray, width: int = 12, mixtures: int = 32, seed: int = 1) -> dict[str, np.ndarray]:
    """A model before training, from how often each id of the vocabulary occurs in a sample.

    Ids that do not occur share entry 0 evenly.
    """
    draw = np.random.default_rng(seed)
    known = np.flatnonzero(counts)
    index = np.zeros(len(counts), np.int32)
    index[known] = np.arange(1, len(known) + 1)
    n = len(known) + 1
    normal = lambda k, scale: draw.normal(0, scale, (n, k)).astype(np.float32)
    usual = np.log(np.r_[0.5, counts[known]]).astype(np.float32)
    return {"index": index, "rare": np.float32(np.log(max(1, len(counts) - len(known)))),
            "query": normal(width, 0.3), "key": normal(width, 0.3), "value": normal(mixtures, 0.3),
            "own": normal(mixtures, 1.0), "emit": usual[:, None] + normal(mixtures, 1.0),
            "near": np.linspace(-1, 0, 2 * STEP, dtype=np.float32)}


def cut_windows(texts: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over ``start`` + text: context ids, the ids to score (-1: none), and the text of each window."""
    context, target, owner = [], [], []
    for i, ids in enumerate(texts):
        n = -(-len(ids) // STEP)
        padded = np.full((n + 1) * STEP, -1, np.int32)
        padded[STEP] = start
        padded[STEP + 1:STEP + len(ids)] = ids[:-1]
        rows = padded.reshape(n + 1, STEP)
        context.append(np.concatenate([rows[:-1], rows[1:]], axis=1))
        goal = np.full(n * STEP, -1, np.int32)
        goal[:len(ids)] = ids
        target.append(goal.reshape(n, STEP))
        owner.append(np.full(n, i))
    return np.concatenate(context), np.concatenate(target), np.concatenate(owner)


_AGE = np.arange(2 * STEP)[None, :] - np.arange(STEP)[:, None]
_NEAR = np.clip(_AGE + STEP - 1, 0, 2 * STEP - 1)


def shares(logits: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Turn ``logits`` into shares that add up to 1 along the last axis, in place."""
    np.exp(np.clip(logits, -LIMIT, LIMIT, out=logits), out=logits)
    if weights is not None:
        logits *= weights
    logits /= total(logits)
    return logits


def total(values: np.ndarray) -> np.ndarray:
    """Sums along the last axis, which is kept."""
    return values @ np.ones((values.shape[-1], 1), np.float32)


def attend(model: dict, context: np.ndarray) -> tuple:
    """Mixture weights for the token after each of the last ``STEP`` places, and what training needs."""
    c = np.maximum(context, 0)
    q, k, v = model["query"].take(c[:, STEP:], 0), model["key"].take(c, 0), model["value"].take(c, 0)
    seen = np.where(_AGE > STEP, np.float32(0), np.exp(model["near"][_NEAR])) * (context >= 0)[:, None, :]
    score = shares(q @ k.transpose(0, 2, 1), seen)
    gate = score @ v
    gate += model["own"].take(c[:, STEP:], 0)
    return shares(gate), score, q, k, v, c


def emissions(model: dict) -> np.ndarray:
    """The mixture's distributions over the vocabulary, one per column."""
    e = np.exp(model["emit"] - model["emit"].max(0))
    return e / e.sum(0)


def log_probabilities(model: dict, emit: np.ndarray, texts: list[np.ndarray], start: int) -> np.ndarray:
    """The log10 probability of each text; ``emit`` comes from :func:`emissions`."""
    index = model["index"]
    context, target, owner = cut_windows([index[t] for t in texts], int(index[start]))
    sums = np.zeros(len(texts))
    for at in range(0, len(context), TOGETHER):
        goal = target[at:at + TOGETHER]
        gate = attend(model, context[at:at + TOGETHER])[0]
        gate *= emit.take(np.maximum(goal, 0), 0)
        logs = np.where(goal < 0, 0, np.log(total(gate)[:, :, 0] + 1e-30) - model["rare"] * (goal == 0))
        sums += np.bincount(owner[at:at + TOGETHER], logs.sum(1), len(texts))
    return sums / np.log(10)


def sums_by_entry(size: int, places: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the ``rows`` of each vocabulary entry; ``places`` names the entry of each row."""
    places = places.ravel()
    order = np.argsort(places.astype(np.uint16) if size <= 65_536 else places, kind="stable")
    places, rows = places[order], rows.take(order, 0)
    first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    sums, ones = np.zeros((size, rows.shape[1]), np.float32), np.ones(len(rows), np.float32)
    # A product with ones adds up long runs of rows several times faster than add.reduceat.
    for entry, start, end in zip(places[first].tolist(), first.tolist(), [*first[1:].tolist(), len(rows)]):
        np.dot(ones[start:end], rows[start:end], out=sums[entry])
    return sums


def gradients(model: dict, context: np.ndarray, goal: np.ndarray) -> dict[str, np.ndarray]:
    """How the mean loss of the tokens in ``goal`` changes with each table."""
    emit, weight = emissions(model), np.float32(1 / (goal >= 0).sum())
    width, mixtures = model["query"].shape[1], emit.shape[1]
    near = np.zeros(_AGE.shape, np.float32)
    by_last, by_context = (np.empty((*places.shape, width + mixtures), np.float32) for places in (goal, context))
    by_goal = np.empty((*goal.shape, mixtures), np.float32)
    for at in range(0, len(context), TOGETHER):
        gate, score, q, k, v, _ = attend(model, context[at:at + TOGETHER])
        some = goal[at:at + TOGETHER]
        real = (some >= 0)[:, :, None] * weight
        share = emit.take(np.maximum(some, 0), 0)
        share *= gate
        share *= real / (total(share) + np.float32(1e-30))
        gate *= real
        gate -= share
        d_score = gate @ v.transpose(0, 2, 1)
        d_score -= total(score * d_score)
        d_score *= score
        near += d_score.sum(0)
        part = slice(at, at + TOGETHER)
        by_last[part, :, :width], by_last[part, :, width:] = d_score @ k, gate
        by_context[part, :, :width], by_context[part, :, width:] = d_score.transpose(0, 2, 1) @ q, score.transpose(0, 2, 1) @ gate
        by_goal[part] = share
    c = np.maximum(context, 0)
    last, seen, share = (sums_by_entry(len(emit), places, rows.reshape(-1, rows.shape[-1])) for places, rows in
                         ((c[:, STEP:], by_last), (c, by_context), (np.maximum(goal, 0), by_goal)))
    return {"query": last[:, :width], "own": last[:, width:], "key": seen[:, :width], "value": seen[:, width:],
            "emit": emit * share.sum(0) - share,
            "near": np.bincount(_NEAR.ravel(), near.ravel(), 2 * STEP).astype(np.float32)}


def train(model: dict, texts: list[np.ndarray], start: int, steps: int, rate: float = 0.03,
          batch: int = 512, seed: int = 1) -> dict[str, np.ndarray]:
    """Fit the model to ``texts`` by gradient descent with moments.

    Every window of every text is used: once each in an order drawn by ``seed``, and again
    in that order where this gives fewer than ``steps`` steps of ``batch`` windows.
    """
    names = (*TABLES, "near")
    model = model | {name: model[name].copy() for name in names}
    index = model["index"]
    context, target, _ = cut_windows([index[t] for t in texts], int(index[start]))
    batch = min(batch, len(context))
    steps = max(steps, -(-len(context) // batch))
    order = np.random.default_rng(seed).permutation(len(context))
    means, squares = ({name: np.zeros_like(model[name]) for name in names} for _ in range(2))
    for step in range(1, steps + 1):
        pick = order.take(np.arange((step - 1) * batch, step * batch), mode="wrap")
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for name, g in gradients(model, context[pick], target[pick]).items():
            mean, square = means[name], squares[name]
            mean *= np.float32(0.9)
            mean += np.float32(0.1) * g
            square *= np.float32(0.99)
            g *= g
            g *= np.float32(0.01)
            square += g
            np.sqrt(square, out=g)
            g += np.float32(1e-8)
            np.divide(mean, g, out=g)
            g *= np.float32(pace * np.sqrt(1 - 0.99**step) / (1 - 0.9**step))
            model[name] -= g
    return model
