"""Find credentials in texts with patterns and a small character network.

Patterns find assignments such as ``token = ...``, access keys and long hex
strings.  Every other string of some length is a candidate for a character
convolutional network, which slides over the whole of it and reads it with the text
around it.  The network learns from the patterns' own findings and from candidates
that are none.  Made-up keys of many alphabets are shown in the places of
harmless candidates, so that it is the look of a key that counts and not the
word before it.  The threshold is the highest, within limits, at which the network
still finds a required share of held-out examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.corpus import corpus_table, text_slices
from wordtide.session import materialize

KINDS = ("assign", "access", "hex")
#: Labelled strings of each class that the network starts from at most, drawn by a hash of their text.
FIRST_EXAMPLES = 3000
#: Labelled strings in one task.
TASK_EXAMPLES = 50_000
#: Share of held-out findings that the network must recognise.
RECALL = 0.98
#: Calibrated probabilities between which the threshold lies, whatever the recall would allow.  Keys of unknown forms are
#: less certain than the held-out ones.
LEAST_PROBABILITY, MOST_PROBABILITY = 0.5, 0.9

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}+")
_BEFORE, _INSIDE, _AFTER = 24, 32, 8
_WIDTH = _BEFORE + _INSIDE + _AFTER
#: Alphabets that keys are written in.
_KEYS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789",
         "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
         "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")
#: Network input: one number for each printable ASCII character, one for padding and one for all others.
_ALPHABET = 97


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern match, in this order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m.group(2)) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _window(text: str, start: int, end: int) -> str:
    """The text before, in and after a candidate, each at its fixed place."""
    return text[max(0, start - _BEFORE):start].rjust(_BEFORE, "\0") + text[start:end][:_INSIDE].ljust(_INSIDE, "\0") + text[end:end + _AFTER].ljust(_AFTER, "\0")


def _windows(text: str, start: int, end: int) -> list[str]:
    """Windows over the whole of a candidate, each half a step beyond the one before."""
    return [_window(text, a, min(end, a + _INSIDE)) for a in range(start, max(start + 1, end - _INSIDE // 2), _INSIDE // 2)]


def with_other_keys(windows: list[str], labels: np.ndarray, seed: int = 5) -> tuple[list[str], np.ndarray]:
    """The examples, and for each secret a made-up key of any alphabet amid the text around a harmless candidate.

    Harmless candidates are also shown in capitals, as headlines are rare.
    """
    rng = np.random.default_rng(seed)
    harmless = [w for w, label in zip(windows, labels, strict=True) if not label]
    more = []
    for _ in range(int(labels.sum()) if harmless else 0):
        around, letters = harmless[rng.integers(len(harmless))], _KEYS[rng.integers(len(_KEYS))]
        key = "".join(letters[i] for i in rng.integers(0, len(letters), rng.integers(16, 2 * _INSIDE)))[:_INSIDE]
        more.append(around[:_BEFORE] + key.ljust(_INSIDE, "\0") + around[-_AFTER:])
    loud = [w[:_BEFORE] + w[_BEFORE:-_AFTER].upper() + w[-_AFTER:] for w in harmless[::2]]
    return windows + more + loud, np.concatenate((labels, np.ones(len(more)), np.zeros(len(loud))))


_CANDIDATES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("windows", pa.list_(pa.string())), ("label", pa.int64())]))
_FOUND = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, base string, candidates array<struct<start: long, end: long, windows: array<string>, label: long>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pattern matches of each text, and its candidates.

    Label 1: the candidate is part of a match; 0: it is not.
    """
    for batch in batches:
        for part in text_slices(batch, "text"):
            counts, base, candidates = np.zeros((len(part), 3), np.int64), [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                text = text or ""
                found = find_secrets(text)
                for _, kind, _ in found:
                    counts[i, kind] += 1
                base.append(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in found))
                own, at, reach = [], 0, 0
                for m in _CANDIDATE.finditer(text):
                    while at < len(found) and found[at][0] < m.end():
                        reach, at = max(reach, found[at][2]), at + 1
                    own.append((m.start(), m.end(), int(reach > m.start())))
                candidates.append([{"start": a, "end": b, "windows": _windows(text, a, b), "label": label} for a, b, label in own])
            yield pa.record_batch({"doc_id": part.column("doc_id"), **{f"n_{kind}": pa.array(counts[:, k]) for k, kind in enumerate(KINDS)},
                                   "base_sha256": pa.array([sha256(x.encode()).hexdigest() for x in base], pa.string()),
                                   "base": pa.array(base, pa.string()), "candidates": pa.array(candidates, _CANDIDATES)})


@dataclass
class CharacterNetwork:
    """Character embeddings, one convolution with max pooling, and a logistic output with its calibration."""

    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    def logits(self, windows: list[str]) -> np.ndarray:
        return np.concatenate([_forward(self.weights, _encoded(windows[i:i + 512]))[0] for i in range(0, len(windows), 512)] or [np.zeros(0)])

    def probability(self, windows: list[str]) -> np.ndarray:
        return _sigmoid(self.scale * self.logits(windows) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _encoded(windows: list[str]) -> np.ndarray:
    codes = np.array([[ord(c) for c in w] for w in windows]).reshape(-1, _WIDTH)
    return np.where(codes == 0, 0, np.where((codes >= 32) & (codes < 127), codes - 31, _ALPHABET - 1))


_FILTER = 5


def _forward(w: dict[str, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, tuple]:
    seen = np.lib.stride_tricks.sliding_window_view(w["embed"][codes], _FILTER, axis=1).transpose(0, 1, 3, 2)
    seen = seen.reshape(len(codes), _WIDTH - _FILTER + 1, -1)
    maps = seen @ w["conv"] + w["conv_bias"]
    # the value's own part of the window and its surroundings are pooled apart
    inside = slice(_BEFORE, _BEFORE + _INSIDE - _FILTER + 1)
    around = np.r_[0:_BEFORE, _BEFORE + _INSIDE - _FILTER + 1:maps.shape[1]]
    tops = [part.argmax(1) for part in (maps[:, inside], maps[:, around])]
    tops = [tops[0] + _BEFORE, around[tops[1]]]
    pooled = np.concatenate([np.take_along_axis(maps, t[:, None], 1)[:, 0] for t in tops], axis=1)
    active = np.maximum(pooled, 0)
    return active @ w["out"] + w["out_bias"], (seen, tops, active)


def _descend(w: dict[str, np.ndarray], windows: list[str], labels: np.ndarray, parts: Iterable[np.ndarray], rate: float, say: np.ndarray) -> None:
    """Change the weights by a step of Adam for each part of the examples; ``say`` is what an example of each class counts."""
    codes, moments = _encoded(windows), {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}
    depth, filters = w["embed"].shape[1], len(w["conv_bias"])
    for step, part in enumerate(parts, 1):
        logit, (seen, tops, active) = _forward(w, codes[part])
        error = (_sigmoid(logit) - labels[part]) * say[labels[part].astype(int)] / len(part)
        back = (error[:, None] * w["out"]) * (active > 0)
        grad = {"out": active.T @ error, "out_bias": error.sum(keepdims=True), "conv": np.zeros_like(w["conv"]), "conv_bias": np.zeros(filters), "embed": np.zeros_like(w["embed"])}
        rows = np.arange(len(part))[:, None]
        for top, own in zip(tops, (back[:, :filters], back[:, filters:]), strict=True):
            used = seen[rows, top]  # example, filter, input of the filter at its largest output
            grad["conv"] += np.einsum("nfi,nf->if", used, own)
            grad["conv_bias"] += own.sum(0)
            to_input = np.einsum("nf,if->nfi", own, w["conv"]).reshape(len(part), filters, _FILTER, depth)
            at = codes[part][rows[:, :, None], top[:, :, None] + np.arange(_FILTER)][..., None] * depth + np.arange(depth)
            grad["embed"] += np.bincount(at.ravel(), to_input.ravel(), grad["embed"].size).reshape(-1, depth)
        for k, g in grad.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def train_network(windows: list[str], labels: np.ndarray, epochs: int = 6, seed: int = 3) -> CharacterNetwork:
    """A new network that has learned from four fifths of a few examples, and is calibrated on the rest.

    Without examples of both classes in both parts the threshold stays above 1
    and the network accepts nothing.
    """
    rng = np.random.default_rng(seed)
    depth, filters = 8, 24
    w = {"embed": rng.normal(0, 0.3, (_ALPHABET, depth)), "conv": rng.normal(0, 0.2, (_FILTER * depth, filters)), "conv_bias": np.zeros(filters),
         "out": rng.normal(0, 0.2, 2 * filters), "out_bias": np.zeros(1)}
    order = rng.permutation(len(windows))
    test, train = order[::5], np.setdiff1d(order, order[::5])
    model = CharacterNetwork(w)
    if min((labels[part] == k).sum() for part in (test, train) for k in (0, 1)) == 0:
        return model
    _descend(w, windows, labels, [part for _ in range(epochs) for part in np.array_split(rng.permutation(train), max(1, len(train) // 64))], 0.01, np.ones(2))
    calibrate(model, model.logits([windows[i] for i in test]), labels[test], np.ones(len(test)), np.ones(2))
    return model


def calibrate(model: CharacterNetwork, logits: np.ndarray, truth: np.ndarray, n: np.ndarray, say: np.ndarray) -> None:
    """Set the scale of the probabilities and the threshold from held-out examples, ``n`` of each logit and class."""
    share = n * say[truth.astype(int)]
    share = share / share.sum()
    for _ in range(200):  # Platt scaling
        error = (_sigmoid(model.scale * logits + model.shift) - truth) * share
        model.scale -= 0.1 * float((error * logits).sum()) / (1 + float((logits**2 * share).sum()))
        model.shift -= 0.1 * float(error.sum())
    found, number = _sigmoid(model.scale * logits + model.shift)[truth == 1], n[truth == 1]
    order = np.argsort(found)
    at = np.searchsorted(np.cumsum(number[order]), int((1 - RECALL) * number.sum()), side="right")
    model.threshold = min(MOST_PROBABILITY, max(LEAST_PROBABILITY, float(found[order][at])))


def _shown(group: pa.Table) -> tuple[list[str], np.ndarray]:
    """The examples of a task in the order of their text, with keys of other forms."""
    rows = sorted(zip(group.column("window").to_pylist(), group.column("secret").to_pylist(), strict=True))
    return with_other_keys([w for w, _ in rows], np.array([secret for _, secret in rows], float), seed=group.column("task")[0].as_py())


def learn_network(scanned: DataFrame) -> CharacterNetwork:
    """Train the network on all ``candidates`` of scanned documents but a fifth, which calibrates it.

    Without examples of both classes in both parts the threshold stays above 1
    and the network accepts nothing.
    """
    examples = scanned.select(F.explode("candidates").alias("x")).select(F.explode("x.windows").alias("window"), (F.col("x.label") == 1).alias("secret")).distinct()
    examples = materialize(examples.withColumn("held", F.pmod(F.xxhash64("window"), F.lit(5)) == 0), "labelled-strings")
    counts = {(r.secret, r.held): r["count"] for r in examples.groupBy("secret", "held").count().collect()}
    if len(counts) < 4:
        return train_network([], np.zeros(0))
    drawn = [row for secret in (True, False) for row in examples.where((F.col("secret") == secret) & ~F.col("held")).orderBy(F.xxhash64("window"), "window").limit(FIRST_EXAMPLES).collect()]
    weights = train_network(*with_other_keys([r.window for r in drawn], np.array([r.secret for r in drawn], float))).weights
    # however many strings a class has, all of them together count as much as those at the start
    say = np.array([min(1.0, FIRST_EXAMPLES / counts[secret, False]) for secret in (False, True)])
    say /= say.max()
    dealt = lambda held: (examples.where(F.col("held") == held)
                          .withColumn("task", F.pmod(F.xxhash64("window", F.lit(1)), F.lit(1 + (counts[False, held] + counts[True, held]) // TASK_EXAMPLES)).cast("int")).groupBy("task"))

    def go_on(group: pa.Table) -> pa.Table:
        windows, labels = _shown(group)
        own, order = {k: v.copy() for k, v in weights.items()}, np.random.default_rng(len(windows)).permutation(len(windows))
        _descend(own, windows, labels, np.array_split(order, max(1, len(order) // 256)), 0.002, say)
        return pa.table({"task": group.column("task")[:1], "n": [len(windows)], "weights": [np.concatenate([v.ravel() for v in own.values()])]})

    learned = sorted(dealt(False).applyInArrow(go_on, "task int, n long, weights array<double>").collect())
    mean = np.average([r.weights for r in learned], axis=0, weights=[r.n for r in learned])
    parts = np.split(mean, np.cumsum([v.size for v in weights.values()])[:-1])
    model = CharacterNetwork({k: part.reshape(v.shape) for (k, v), part in zip(weights.items(), parts, strict=True)})

    def judged(group: pa.Table) -> pa.Table:
        windows, labels = _shown(group)
        return pa.table({"logit": np.round(model.logits(windows), 2), "secret": labels})

    held = dealt(True).applyInArrow(judged, "logit double, secret double").groupBy("logit", "secret").count().orderBy("logit", "secret").collect()
    calibrate(model, *(np.array(x, float) for x in zip(*held, strict=True)), say)
    return model


def scan_documents(docs: DataFrame, learn_from: DataFrame | None = None) -> DataFrame:
    """Credentials in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (a digest of the
    matches' places), ``base`` (``kind:start:end`` of the matches) and ``learned``
    (``network:start:end`` of what the network adds), in characters.  A null text
    is an empty one.  The network learns from ``docs``, or from other documents.
    """
    scan = lambda rows: materialize(rows.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, _FOUND), "secrets")
    scanned = scan(docs)
    network = learn_network(scanned if learn_from is None else scan(learn_from))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[c for c in own if c["label"] == 0] for own in batch.column("candidates").to_pylist()]
            accepted = iter(network.probability([w for own in rows for c in own for w in c["windows"]]) >= network.threshold)
            found = [[(c, [next(accepted) for _ in c["windows"]]) for c in own] for own in rows]
            learned = [",".join(f"network:{c['start']}:{c['end']}" for c, hits in own if any(hits)) for own in found]
            yield pa.record_batch({**{name: batch.column(name) for name in batch.schema.names if name != "candidates"}, "learned": pa.array(learned, pa.string())})

    return scanned.mapInArrow(run, _FOUND.rpartition(", candidates")[0] + ", learned string")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of credentials in every stored document; ``spans`` has the patterns' matches, then the network's."""
    found = scan_documents(corpus_table(spark, tables_dir, "documents"))
    both = F.split(F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif("learned", F.lit(""))), ",")
    kinds = F.create_map(*[F.lit(x) for kind in enumerate((*KINDS, "network")) for x in reversed(kind)])
    placed = F.array_sort(F.transform(F.filter(both, lambda x: x != ""), lambda x: F.struct(
        F.split_part(x, F.lit(":"), F.lit(2)).cast("long").alias("start"), kinds[F.split_part(x, F.lit(":"), F.lit(1))].alias("kind"), x.alias("span"))))
    return found.select("doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", F.array_join(F.transform(placed, lambda x: x.span), ",").alias("spans"))
