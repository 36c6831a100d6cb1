"""A bidirectional gated recurrent network over bytes that labels every position.

Plain numpy: training by backpropagation through time with Adam, and inference in float32. Each
direction keeps a hidden state ``h``; an update gate ``z`` and a reset gate ``r`` decide how much of
it the next byte replaces. Both directions' states at a position give its class probabilities.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def padded(units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte codes (rows by positions) and a mask of the positions in use."""
    sizes = np.array([len(u) for u in units])
    mask = np.arange(max(1, sizes.max(initial=1)))[None, :] < sizes[:, None]
    codes = np.zeros(mask.shape, np.int64)
    codes[mask] = np.frombuffer(b"".join(units), np.uint8)
    return codes, mask


class ByteNetwork:
    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 7):
        rng, self.hidden = np.random.default_rng(seed), hidden
        self.p = {"out": rng.normal(0, 0.1, (2 * hidden, classes)), "bias": np.zeros(classes)}
        for d in "fb":
            self.p |= {
                f"in_{d}": rng.normal(0, 0.3, (256, 3 * hidden)),
                f"rec_{d}": rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)),
                f"add_{d}": np.zeros(3 * hidden),
            }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _run(self, d: str, codes: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (positions, rows, hidden) of one direction."""
        n, length = codes.shape
        hid, rec, add = self.hidden, self.p[f"rec_{d}"], self.p[f"add_{d}"]
        h, states = np.zeros((n, hid), np.float32), np.empty((length, n, hid), np.float32)
        for t in range(length) if d == "f" else range(length - 1, -1, -1):
            x, a = self.p[f"in_{d}"][codes[:, t]], h @ rec + add
            gates = _sigmoid(x[:, : 2 * hid] + a[:, : 2 * hid])
            z, r = gates[:, :hid], gates[:, hid:]
            c = np.tanh(x[:, 2 * hid :] + r * a[:, 2 * hid :])
            if keep is not None:
                keep.append((t, h, z, r, c, a[:, 2 * hid :]))
            h = (h + z * (c - h)) * mask[:, t, None]
            states[t] = h
        return states

    def _log_probabilities(self, both: np.ndarray) -> np.ndarray:
        s = both @ self.p["out"] + self.p["bias"]
        s -= s.max(axis=-1, keepdims=True)
        return s - np.log(np.exp(s).sum(axis=-1, keepdims=True))

    def label_sums(self, units: list[bytes]) -> np.ndarray:
        """For every unit the log probabilities of the classes, added up over its positions."""
        out = np.zeros((len(units), len(self.p["bias"])), np.float32)
        order = sorted(range(len(units)), key=lambda i: len(units[i]))
        for at in range(0, len(order), 2048):
            rows = order[at : at + 2048]
            codes, mask = padded([units[i] for i in rows])
            both = np.concatenate([self._run("f", codes, mask), self._run("b", codes, mask)], axis=2)
            out[rows] = (self._log_probabilities(both) * mask.T[:, :, None]).sum(axis=0)
        return out

    def _gradients(self, codes: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        hid, kept = self.hidden, {"f": [], "b": []}
        both = np.concatenate([self._run(d, codes, mask, kept[d]) for d in "fb"], axis=2)
        error = np.exp(self._log_probabilities(both))
        error[:, np.arange(len(labels)), labels] -= 1
        error *= mask.T[:, :, None] / mask.sum()
        g = {"out": np.tensordot(both, error, ((0, 1), (0, 1))), "bias": error.sum(axis=(0, 1))}
        back = error @ self.p["out"].T
        for i, d in enumerate("fb"):
            rec, dh = self.p[f"rec_{d}"], 0
            g |= {f"{k}_{d}": np.zeros_like(self.p[f"{k}_{d}"]) for k in ("in", "rec", "add")}
            for t, h, z, r, c, ac in reversed(kept[d]):
                dn = (dh + back[t, :, i * hid : (i + 1) * hid]) * mask[:, t, None]
                dc = dn * z * (1 - c * c)
                dz, dr = dn * (c - h) * z * (1 - z), dc * ac * r * (1 - r)
                da = np.concatenate([dz, dr, dc * r], axis=1)
                np.add.at(g[f"in_{d}"], codes[:, t], np.concatenate([dz, dr, dc], axis=1))
                g[f"rec_{d}"] += h.T @ da
                g[f"add_{d}"] += da.sum(axis=0)
                dh = dn * (1 - z) + da @ rec.T
        return g

    def fit(self, units: list[bytes], labels: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.01, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(units), batch)
            g = self._gradients(*padded([units[i] for i in rows]), labels[rows])
            now = rate * (1 - step / (steps + 1))
            for k, v in g.items():
                mean[k] = 0.9 * mean[k] + 0.1 * v
                square[k] = 0.99 * square[k] + 0.01 * v * v
                self.p[k] -= (now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
