"""A bidirectional gated recurrent network over bytes that labels every position, in NumPy.

Gates use the softsign curve x / (1 + |x|) in place of sigmoid and tanh: it trains as well here and costs a fraction."""

from __future__ import annotations

import numpy as np

WINDOW = 128


def _sign(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


def new_network(classes: int, hidden: int = 8, seed: int = 0) -> dict[str, np.ndarray]:
    """Random weights: for each direction, three gates' byte tables (256 x hidden) and recurrent matrices, and one output layer."""
    rng = np.random.default_rng(seed)
    net = {"out": rng.normal(0, 0.1, (2 * hidden, classes)), "bias": np.zeros(classes)}
    for side in "fb":
        net |= {f"{side}{gate}": rng.normal(0, 0.3, (256, hidden)) for gate in "zrn"}
        net |= {f"{side}u{gate}": rng.normal(0, 0.5 / np.sqrt(hidden), (hidden, hidden)) for gate in "zrn"}
        net[f"{side}z"] += 1.0
    return {k: v.astype(np.float32) for k, v in net.items()}


def _states(net: dict, side: str, x: np.ndarray, kept: list | None = None) -> np.ndarray:
    """Hidden states after each byte of x (time x windows).  `kept` collects what the backward pass needs."""
    hidden = net["out"].shape[0] // 2
    h = np.zeros((x.shape[1], hidden), np.float32)
    out = np.empty((*x.shape, hidden), np.float32)
    tables, matrices = [net[side + g] for g in "zrn"], [net[f"{side}u{g}"] for g in "zrn"]
    for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
        az, ar = tables[0][x[t]], tables[1][x[t]]
        az += h @ matrices[0]
        ar += h @ matrices[1]
        z, r, m = 0.5 + 0.5 * _sign(az), 0.5 + 0.5 * _sign(ar), h @ matrices[2]
        an = tables[2][x[t]]
        an += r * m
        n = _sign(an)
        if kept is not None:
            kept.append((t, h, az, ar, an, z, r, m, n))
        h = n + z * (h - n)
        out[t] = h
    return out


def _fast_states(net: dict, side: str, x: np.ndarray) -> np.ndarray:
    """What _states gives, computed in place in a few small buffers that stay in the processor's cache."""
    hidden = net["out"].shape[0] // 2
    tables, halves = [net[side + g] for g in "zrn"], net[f"{side}un"] / 2
    gates = np.stack([net[f"{side}uz"], net[f"{side}ur"]])
    h, m, n, size = (np.zeros((x.shape[1], hidden), np.float32) for _ in range(4))
    a, more, sizes = (np.zeros((2, x.shape[1], hidden), np.float32) for _ in range(3))
    out = np.empty((*x.shape, hidden), np.float32)
    for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
        for k in (0, 1):
            np.take(tables[k], x[t], axis=0, out=a[k], mode="clip")
        np.matmul(h, gates, out=more)
        a += more
        np.abs(a, out=sizes)
        sizes += 1
        a /= sizes
        a += 1  # twice the gates' values
        np.matmul(h, halves, out=m)
        m *= a[1]
        np.take(tables[2], x[t], axis=0, out=n, mode="clip")
        n += m
        np.abs(n, out=size)
        size += 1
        n /= size
        h -= n
        h *= a[0]
        h *= 0.5
        h += n
        out[t] = h
    return out


def position_scores(net: dict, x: np.ndarray) -> np.ndarray:
    """Class probabilities of every position: classes x time x windows."""
    hidden = net["out"].shape[0] // 2
    scores = net["out"][:hidden].T @ _fast_states(net, "f", x).reshape(-1, hidden).T
    scores += net["out"][hidden:].T @ _fast_states(net, "b", x).reshape(-1, hidden).T
    scores += net["bias"][:, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores.reshape(-1, *x.shape)


def gradients(net: dict, x: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Cross-entropy over all positions, and its gradients by backpropagation through time.

    x: time x windows.  labels: one class per window.  weight: what each position counts, 0 for padding."""
    hidden = net["out"].shape[0] // 2
    kept = {side: [] for side in "fb"}
    states = np.concatenate([_states(net, side, x, kept[side]) for side in "fb"], axis=-1)
    scores = states @ net["out"] + net["bias"]
    scores -= scores.max(axis=-1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=-1, keepdims=True))
    picked = np.take_along_axis(scores, np.broadcast_to(labels[None, :, None], (*x.shape, 1)), axis=-1)[..., 0]
    delta = np.exp(scores)
    delta[:, np.arange(x.shape[1]), labels] -= 1
    delta *= weight[..., None]
    grad = {k: np.zeros_like(v) for k, v in net.items()}
    grad["out"] = states.reshape(-1, 2 * hidden).T @ delta.reshape(-1, delta.shape[-1])
    grad["bias"] = delta.sum(axis=(0, 1))
    back = delta @ net["out"].T
    order = np.argsort(x, axis=None, kind="stable")
    seen, heads = np.unique(x.reshape(-1)[order], return_index=True)
    for side, part in (("f", slice(None, hidden)), ("b", slice(hidden, None))):
        uz, ur, un = (net[f"{side}u{g}"] for g in "zrn")
        dh = np.zeros((x.shape[1], hidden), np.float32)
        steps = {gate: np.empty((*x.shape, hidden), back.dtype) for gate in "zrn"}
        for t, h, az, ar, an, z, r, m, n in reversed(kept[side]):
            dh = dh + back[t][:, part]
            dn = dh * (1 - z) / (1 + np.abs(an)) ** 2
            dz = dh * (h - n) * 0.5 / (1 + np.abs(az)) ** 2
            dr = dn * m * 0.5 / (1 + np.abs(ar)) ** 2
            for gate, d in (("z", dz), ("r", dr), ("n", dn)):
                steps[gate][t] = d
            dm = dn * r
            grad[f"{side}uz"] += h.T @ dz
            grad[f"{side}ur"] += h.T @ dr
            grad[f"{side}un"] += h.T @ dm
            dh = dh * z + dz @ uz.T + dr @ ur.T + dm @ un.T
        for gate, d in steps.items():
            grad[side + gate][seen] = np.add.reduceat(d.reshape(-1, hidden)[order], heads)
    return float(-(picked * weight).sum()), grad


def cut_windows(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole texts as equal cuts of at most `window` bytes: bytes (time x cuts), cut lengths, and the text of each cut."""
    sizes = np.array([len(t) for t in texts], np.int64)
    cuts = -(-sizes // window)
    owner = np.repeat(np.arange(len(texts)), cuts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    edge = lambda k: k * sizes[owner] // cuts[owner]
    start, lengths = edge(place) + (np.cumsum(sizes) - sizes)[owner], edge(place + 1) - edge(place)
    raw = np.frombuffer(b"".join(texts) + bytes(window), np.uint8)
    step = np.arange(window)[:, None]
    x = raw[start + step]
    x[step >= lengths] = 0
    return x, lengths, owner


def train(texts: list[bytes], labels: np.ndarray, classes: int, steps: int = 250, batch: int = 192, rate: float = 0.02,
          window: int = 64, seed: int = 0) -> dict[str, np.ndarray]:
    """Fit a network to texts with one label each (Adam, falling rate)."""
    net, rng = new_network(classes, seed=seed), np.random.default_rng(seed)
    x, lengths, owner = cut_windows(texts, window)
    of_class = [np.flatnonzero(labels[owner] == c) for c in range(classes)]
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(own, -(-batch // classes)) for own in of_class if len(own)])
        weight = (np.arange(window)[:, None] < lengths[pick]).astype(np.float32)
        _, grad = gradients(net, x[:, pick], labels[owner[pick]], weight / weight.sum())
        norm = max(1.0, float(np.sqrt(sum((g ** 2).sum() for g in grad.values()))))
        for k, g in grad.items():
            first[k] += 0.1 * (g / norm - first[k])
            second[k] += 0.01 * ((g / norm) ** 2 - second[k])
            net[k] -= (rate * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9 ** step))
                       / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return net
