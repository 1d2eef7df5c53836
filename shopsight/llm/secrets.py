"""Secrets in texts: fixed patterns, and a small character network for the rest.

Three patterns always count: a value assigned to a name like ``token``, an
access key id, and a long run of lower-case hexadecimal digits. Other long runs
of key characters that hold a digit are candidates. A one-dimensional
convolutional network reads every candidate with the characters around it, a long
one in overlapping windows of which the most suspicious counts, and adds those that
look like secrets.

The network is trained on labelled findings: windows of text with 1 for a secret
and 0 for anything else. It learns from every finding: in each round the executors add
up the slopes over their own, and only these sums meet. A fifth of the different
windows is kept back to calibrate its scores (by logistic scaling) and to choose the
threshold: the highest that still finds ``LEAST_RECALL`` of the kept-back secrets.
Without findings of both labels nothing is added to the patterns.

Positions are code points, ends exclusive. A null text counts as empty.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.stored import stored

KINDS = ("assign", "access", "hex", "model")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_DIGIT = re.compile(r"[0-9]")

#: Labelled findings of each label that it takes to train a network.
LEAST_FINDINGS = 20
LEAST_RECALL = 0.99
#: Steps of the training, each over all findings, and how far one goes.
ROUNDS, RATE = 60, 0.05
#: Different findings that a task reads in each step, about. Starting the task takes as long as reading them.
FINDINGS_A_TASK = 1000

#: Characters before a window's start and from it on that the network reads.
BEFORE, FROM_START = 24, 40
#: Windows of a long candidate start this far apart; the last one reads this far beyond its end.
STEP, BEYOND = 24, 8
_WIDTH = 5
_FILTERS = 24

#: One class for each sort of character.
_CLASSES = ["abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/", "=", "-_", ".", "\"'", ":", " ", "\n"]
_CLASS_OF = np.full(129, len(_CLASSES), np.int64)
for _number, _characters in enumerate(_CLASSES):
    _CLASS_OF[[ord(c) for c in _characters]] = _number
_CLASS_COUNT = len(_CLASSES) + 1


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all pattern matches, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of 16 or more key characters with a digit."""
    return [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(text, *m.span())]


def _overlaps(start: int, end: int, spans: list[tuple[int, int, int]]) -> bool:
    return any(start < e and s < end for s, _, e in spans)


def window(text: str, start: int) -> str:
    """What the network reads from ``start`` on."""
    return text[max(0, start - BEFORE) : start].rjust(BEFORE, "\n") + text[start : start + FROM_START].ljust(FROM_START, "\n")


def window_starts(start: int, end: int) -> range:
    """Where the windows begin that together cover a candidate and what follows it."""
    return range(start, max(start + 1, end + BEYOND - FROM_START + STEP), STEP)


class SecretNetwork:
    """Convolution over characters, the strongest answer of each filter, and a logistic output."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.15, (_WIDTH * _CLASS_COUNT, _FILTERS))
        self.offsets = np.zeros(_FILTERS)
        self.output = random.normal(0, 0.3, _FILTERS)
        self.bias = np.zeros(1)
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _patches(self, windows: list[str]) -> np.ndarray:
        points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32).reshape(len(windows), -1)
        classes = np.eye(_CLASS_COUNT)[_CLASS_OF[np.minimum(points, 128)]]
        steps = classes.shape[1] - _WIDTH + 1
        return np.concatenate([classes[:, k : k + steps] for k in range(_WIDTH)], axis=2)

    def _raw(self, windows: list[str]) -> np.ndarray:
        """Answers in hundredths, so that any number of windows have few different ones."""
        answers = self._patches(windows) @ self.filters + self.offsets
        return np.clip(np.round(np.maximum(answers.max(axis=1), 0) @ self.output + self.bias, 2), -100, 100)

    def raw_scores(self, windows: Iterable[str]) -> np.ndarray:
        return np.concatenate([*(self._raw(part) for part in batched(windows, 256)), np.empty(0)])

    def calibrated(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * raw + self.shift, -30, 30)))

    def score(self, windows: Iterable[str]) -> np.ndarray:
        """Calibrated probability of a secret for each window."""
        return self.calibrated(self.raw_scores(windows))

    def slopes(self, windows: list[str], labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How the weighted loss over the windows changes with each parameter, in the order of ``parameters``."""
        total = np.zeros(sum(p.size for p in self.parameters))
        for begin in range(0, len(windows), 256):
            own = slice(begin, begin + 256)
            patches = self._patches(windows[own])
            answers = patches @ self.filters + self.offsets
            where = answers.argmax(axis=1)
            strongest = np.take_along_axis(answers, where[:, None], axis=1)[:, 0]
            active = np.maximum(strongest, 0)
            told = 1 / (1 + np.exp(-np.clip(active @ self.output + self.bias, -30, 30)))
            error = (told - labels[own]) * weights[own]
            back = error[:, None] * self.output * (strongest > 0)
            seen = patches[np.arange(len(error))[:, None], where]
            parts = [np.einsum("bfp,bf->pf", seen, back), back.sum(axis=0), active.T @ error, error.sum(keepdims=True)]
            total += np.concatenate([part.ravel() for part in parts])
        return total

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.offsets, self.output, self.bias]

    def learn(self, slopes_now: Callable[[], Iterable[np.ndarray]], rounds: int = ROUNDS, rate: float = RATE) -> None:
        """Adam steps over all findings; ``slopes_now`` gives the slopes of each part of them for the parameters as they are."""
        speed = square = np.zeros(sum(p.size for p in self.parameters))
        for step in range(1, rounds + 1):
            slopes = sum(slopes_now(), np.zeros_like(speed))
            speed = 0.9 * speed + 0.1 * slopes
            square = 0.99 * square + 0.01 * slopes**2
            change = rate * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            for parameter in self.parameters:
                parameter -= change[: parameter.size].reshape(parameter.shape)
                change = change[parameter.size :]

    def calibrate(self, raw: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> None:
        """Sets scale, shift and threshold by findings kept back: how many of each label have each raw score."""
        # Smoothed targets keep the scale finite where the two labels part cleanly.
        ones, every = counts[labels > 0].sum(), max(1, counts.sum())
        target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (every - ones + 2))
        for _ in range(500):
            error = (1 / (1 + np.exp(-np.clip(self.scale * raw + self.shift, -30, 30))) - target) * counts / every
            self.scale -= 0.05 * float((error * raw).sum())
            self.shift -= 0.05 * float(error.sum())
        scores, found = self.calibrated(raw[labels > 0]), counts[labels > 0]
        order = np.argsort(scores)
        missed = np.searchsorted(np.cumsum(found[order]), int((1 - LEAST_RECALL) * ones), side="right")
        self.threshold = scores[order[missed]] if ones else 1.0


def labelled_findings(docs: DataFrame) -> DataFrame:
    """``window`` and ``label`` of every candidate's windows: 1 where a pattern matches in it too."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch["text"]:
                text = value.as_py() or ""
                found = candidates(text)
                spans = pattern_spans(text) if found else []
                out += [
                    (window(text, at), int(_overlaps(at, min(e, at + FROM_START), spans)))
                    for s, e in found
                    for at in window_starts(s, e)
                ]
            windows, labels = zip(*out, strict=True) if out else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.string()), pa.array(labels, pa.int32())], ["window", "label"])

    return docs.select(F.col("text").cast("string")).mapInArrow(label, "window string, label int")


def train(findings: DataFrame) -> SecretNetwork | None:
    """The network for all ``findings``; None if a label has fewer than ``LEAST_FINDINGS``."""
    # Equal findings are read once and weigh as many as they are.
    findings = stored(
        findings.groupBy("window", "label")
        .agg(F.count("*").alias("count"))
        .withColumn("kept_back", F.pmod(F.xxhash64("window"), F.lit(5)) == 0)
    )
    sizes = findings.groupBy("label").agg(F.sum("count"), F.count("*")).collect()
    of_label = {label: every for label, every, _ in sizes}
    if min(of_label.get(label, 0) for label in (0, 1)) < LEAST_FINDINGS:
        return None
    # Every step starts its tasks anew, so their number goes by the findings, not by how many partitions the shuffle made.
    findings = findings.coalesce(-(-sum(different for *_, different in sizes) // FINDINGS_A_TASK))
    used, kept_back = findings.where("not kept_back"), findings.where("kept_back")
    network = SecretNetwork()

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            # Both labels weigh the same, however many findings they have.
            weights = batch["count"].to_numpy() / np.where(labels > 0, 2 * of_label[1], 2 * of_label[0])
            own = network.slopes(batch["window"].to_pylist(), labels, weights)
            yield pa.RecordBatch.from_arrays([pa.array([own.tobytes()], pa.binary())], ["slopes"])

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = pa.array(network.raw_scores(batch["window"].to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([raw, batch["label"], batch["count"]], ["raw", "label", "count"])

    network.learn(lambda: [np.frombuffer(row.slopes) for row in used.mapInArrow(slopes, "slopes binary").collect()])
    scored = kept_back.mapInArrow(raw_scores, "raw double, label int, count long")
    levels = scored.groupBy("raw", "label").agg(F.sum("count").alias("count")).orderBy("raw", "label").toPandas()
    network.calibrate(*(levels[column].to_numpy() for column in ("raw", "label", "count")))
    return network


def _all_spans(texts: list[str], network: SecretNetwork | None) -> list[list[tuple[int, int, int]]]:
    every = [pattern_spans(text) for text in texts]
    if network is not None:
        open_ones = [
            (i, s, e) for i, text in enumerate(texts) for s, e in candidates(text) if not _overlaps(s, e, every[i])
        ]
        starts = [window_starts(s, e) for _, s, e in open_ones]
        scores = network.score(window(texts[i], at) for (i, _, _), own in zip(open_ones, starts, strict=True) for at in own)
        last = 0
        for (i, start, end), own in zip(open_ones, starts, strict=True):
            first, last = last, last + len(own)
            if scores[first:last].max() >= network.threshold:
                every[i].append((start, 3, end))
    return [sorted(spans) for spans in every]


def secret_spans(docs: DataFrame, network: SecretNetwork | None) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind; ordered) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 512):
                part = batch.slice(begin, 512)
                found = _all_spans([t or "" for t in part["text"].to_pylist()], shared.value)
                rows = [[{"start": s, "end": e, "kind": KINDS[k]} for s, k, e in spans] for spans in found]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, spans array<struct<start: long, end: long, kind: string>>"
    )


def redact(docs: DataFrame, network: SecretNetwork | None, placeholder: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced; ``n_chars``, if there, counts the new text."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 512):
                part = batch.slice(begin, 512)
                texts = part["text"].to_pylist()
                for i, spans in enumerate(_all_spans([t or "" for t in texts], shared.value)):
                    kept, at = [], 0
                    for start, _, end in spans:
                        if end > at:
                            kept += [texts[i][at:start], placeholder] if start >= at else []
                            at = end
                    if spans:
                        texts[i] = "".join([*kept, texts[i][at:]])
                place = part.schema.get_field_index("text")
                yield part.set_column(place, "text", pa.array(texts, part.schema.field("text").type))

    clean = docs.mapInArrow(replace, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts by pattern and all spans as one string."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = secret_spans(docs, train(labelled_findings(docs)))

    def told(only_patterns: bool):
        spans = F.filter("spans", lambda s: s["kind"] != "model") if only_patterns else F.col("spans")
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(told(True), 256).alias("base_sha256"),
        told(False).alias("spans"),
    )
