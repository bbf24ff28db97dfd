"""Personal data in texts: exact patterns, and a character tagger that finds more.

The tagger reads the characters of a window in both directions with a small LSTM; a linear
chain of transition scores (a CRF) picks the best sequence of tags. It is trained here, in
numpy, from labelled spans. Whole texts are read in overlapping windows, and where two windows
overlap, each character takes the tag of the window that sees more around it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # place in KINDS, start, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where no digit stands before it, which keeps long numbers cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns: leftmost, without overlap within a kind, then checked."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            spans.append((0, start, m.end()))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                spans.append((1, *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = "".join(_DIGIT.findall(m[0]))
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((2, *m.span()))
        for m in _PHONE.finditer(text):
            if 8 <= len(_DIGIT.findall(m[0])) <= 15:
                spans.append((3, *m.span()))
    return spans


# Characters that the tagger tells apart; others are letters, capitals, digits or marks.
_OWN_CLASS = " \n@.-+()_%:/,=\"'"
_CLASSES = len(_OWN_CLASS) + 5
_CLASS_OF = np.array([
    1 + _OWN_CLASS.index(c) if c in _OWN_CLASS else len(_OWN_CLASS) + (
        1 if c.isdigit() else 2 if c.isupper() else 3 if c.isalpha() else 4)
    for c in map(chr, range(128))] + [len(_OWN_CLASS) + 3], np.uint8)

WINDOW = 256
OVERLAP = 32
HIDDEN = 8
TAGS = len(KINDS) + 1
BATCH = 2048
TRAINING_TEXTS = 4_000
TRAINING_WINDOW = 64


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CLASS_OF[np.minimum(codes, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class SpanTagger:
    """Bidirectional character LSTM with a CRF on top.

    ``inputs`` holds the gates' input weights by direction and character class, ``states``
    their weights on the last state, ``outputs`` the tag scores of both states, ``steps`` the
    score of each tag after each other. Gates are in the order in, forget, out, candidate.
    """

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        self.inputs = r.normal(0, 0.3, (2, _CLASSES, 4 * HIDDEN))
        self.inputs[:, :, HIDDEN:2 * HIDDEN] += 1
        self.states = r.normal(0, 0.3, (2, HIDDEN, 4 * HIDDEN))
        self.outputs = r.normal(0, 0.3, (2 * HIDDEN + 1, TAGS))
        self.steps = np.zeros((TAGS, TAGS))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.outputs, self.steps]

    # -- training ----------------------------------------------------------------------

    def _read(self, x: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """States for characters (time, window), and what the way back needs."""
        h = c = np.zeros((x.shape[1], HIDDEN))
        out, kept = np.empty((*x.shape, HIDDEN)), []
        for t in range(len(x)):
            z = self.inputs[way][x[t]] + h @ self.states[way]
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, 1)
            before, c = c, f * c + i * new
            kept.append((h, before, i, f, o, new, np.tanh(c)))
            h = out[t] = o * kept[-1][-1]
        return out, kept

    def _learn(self, x: np.ndarray, way: int, kept: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the input and state weights, given those of the states."""
        inputs, states = np.zeros_like(self.inputs[way]), np.zeros_like(self.states[way])
        dh = dc = np.zeros((x.shape[1], HIDDEN))
        for t in range(len(x) - 1, -1, -1):
            h, before, i, f, o, new, shown = kept[t]
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - shown ** 2)
            dz = np.hstack([dc * new * i * (1 - i), dc * before * f * (1 - f),
                            dh * shown * o * (1 - o), dc * i * (1 - new ** 2)])
            np.add.at(inputs, x[t], dz)
            states += h.T @ dz
            dh, dc = dz @ self.states[way].T, dc * f
        return inputs, states

    def slopes(self, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log likelihood of tags ``y`` for characters ``x``, and its slopes."""
        (ahead, kept), (back, kept_back) = self._read(x, 0), self._read(x[::-1], 1)
        both = np.concatenate([ahead, back[::-1], np.ones((*x.shape, 1))], 2)
        scores = both @ self.outputs
        total = lambda a, axis: (m := a.max(axis, keepdims=True)).squeeze(axis) + np.log(np.exp(a - m).sum(axis))
        left, right = np.empty_like(scores), np.zeros_like(scores)
        left[0] = scores[0]
        for t in range(1, len(x)):
            left[t] = scores[t] + total(left[t - 1][:, :, None] + self.steps, 1)
        for t in range(len(x) - 2, -1, -1):
            right[t] = total(self.steps + (scores[t + 1] + right[t + 1])[:, None, :], 2)
        whole = total(left[-1], 1)
        pairs = np.exp(left[:-1, :, :, None] + self.steps + (scores[1:] + right[1:])[:, :, None, :]
                       - whole[:, None, None]).sum((0, 1))
        truth = np.eye(TAGS)[y]
        n = x.shape[1]
        given = (scores * truth).sum() + self.steps[y[:-1], y[1:]].sum()
        dscores = (np.exp(left + right - whole[:, None]) - truth) / n
        dsteps = (pairs - np.einsum("tbi,tbj->ij", truth[:-1], truth[1:])) / n
        doutputs = np.einsum("tbh,tbk->hk", both, dscores)
        dboth = dscores @ self.outputs.T
        one = self._learn(x, 0, kept, dboth[:, :, :HIDDEN])
        two = self._learn(x[::-1], 1, kept_back, dboth[::-1, :, HIDDEN:2 * HIDDEN])
        return (whole.sum() - given) / n, [np.stack([one[0], two[0]]), np.stack([one[1], two[1]]), doutputs, dsteps]

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 300, size: int = 64, rate: float = 0.02,
            seed: int = 3) -> float:
        """Train on windows (window, time) of characters and tags with Adam; return the last loss."""
        r, loss = np.random.default_rng(seed), 0.0
        means = [np.zeros_like(w) for w in self.weights()]
        squares = [np.zeros_like(w) for w in self.weights()]
        for n in range(1, rounds + 1):
            rows = r.integers(0, len(x), size)
            now, slopes = self.slopes(x[rows].T, y[rows].T)
            loss = now if n == 1 else 0.95 * loss + 0.05 * now
            norm = max(1.0, float(np.sqrt(sum((s ** 2).sum() for s in slopes))) / 5)
            for w, s, m, v in zip(self.weights(), slopes, means, squares, strict=True):
                m += 0.1 * (s / norm - m)
                v += 0.01 * ((s / norm) ** 2 - v)
                w -= rate * (1 - n / (rounds + 1)) * (m / (1 - 0.9 ** n)) / (np.sqrt(v / (1 - 0.99 ** n)) + 1e-8)
        return loss

    # -- tagging -----------------------------------------------------------------------

    def _states(self, x: np.ndarray, way: int) -> np.ndarray:
        """States for characters (time, window), time first, in single precision."""
        # sigmoid(z) = (1 + tanh(z / 2)) / 2: with halved weights, one tanh serves all gates.
        half = np.array([0.5] * 3 * HIDDEN + [1] * HIDDEN)
        inputs, states = ((w[way] * half).astype(np.float32) for w in (self.inputs, self.states))
        states = np.ascontiguousarray(states.T)
        rows, out = np.ascontiguousarray(inputs.T), np.empty((len(x), HIDDEN, x.shape[1]), np.float32)
        h, c = (np.zeros((HIDDEN, x.shape[1]), np.float32) for _ in range(2))
        for t in range(len(x)):
            z = states @ h
            z += rows.take(x[t], 1)
            np.tanh(z, out=z)
            gates = z[:3 * HIDDEN]
            gates += 1
            gates *= 0.5
            c *= gates[HIDDEN:2 * HIDDEN]
            c += gates[:HIDDEN] * z[3 * HIDDEN:]
            h = np.tanh(c, out=out[t])
            h *= gates[2 * HIDDEN:]
        return out

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The best tags (window, time) for windows of characters (window, time)."""
        x = np.ascontiguousarray(x.T)
        outputs, steps = self.outputs.astype(np.float32), self.steps.astype(np.float32)
        ahead, back = self._states(x, 0), self._states(x[::-1], 1)[::-1]
        one, two = (np.ascontiguousarray(outputs[a:a + HIDDEN].T) for a in (0, HIDDEN))
        came = np.zeros((len(x), TAGS, x.shape[1]), np.uint8)
        best = one @ ahead[0] + two @ back[0] + outputs[-1][:, None]
        for t in range(1, len(x)):
            now = best[0] + steps[0][:, None]
            for tag in range(1, TAGS):
                other = best[tag] + steps[tag][:, None]
                came[t][other > now] = tag
                np.maximum(now, other, out=now)
            best = one @ ahead[t]
            best += two @ back[t]
            best += now
            best += outputs[-1][:, None]
        tags, columns = np.empty(x.shape, np.uint8), np.arange(x.shape[1])
        tags[-1] = best.argmax(0)
        for t in range(len(x) - 1, 0, -1):
            tags[t - 1] = came[t][tags[t], columns]
        return tags.T

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Tagged spans of whole texts, read in overlapping windows."""
        step = WINDOW - OVERLAP
        classes = [character_classes(t) for t in texts]
        counts = [max(1, -(-(len(c) - OVERLAP) // step)) if len(c) else 0 for c in classes]
        windows = np.zeros((sum(counts), WINDOW), np.uint8)
        row = 0
        for c, n in zip(classes, counts, strict=True):
            for i in range(n):
                part = c[i * step:i * step + WINDOW]
                windows[row, :len(part)] = part
                row += 1
        tags = [self.tag(windows[i:i + BATCH]) for i in range(0, len(windows), BATCH)]
        tags = np.concatenate(tags) if tags else windows
        found, row = [], 0
        for c, n in zip(classes, counts, strict=True):
            # Each window decides up to the middle of its overlap with the next.
            own = np.zeros(len(c), np.uint8)
            for i in range(n):
                begin = i * step + (OVERLAP // 2 if i else 0)
                part = tags[row, begin - i * step:len(c) - i * step]
                own[begin:begin + len(part)] = part
                row += 1
            edges = np.flatnonzero(np.diff(own, prepend=0, append=0)) if own.any() else ()
            found.append([(int(own[a]) - 1, int(a), int(b)) for a, b in zip(edges, edges[1:], strict=False) if own[a]])
        return found


def training_windows(texts: list[str], spans: list[list[Span]], seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Windows around labelled spans and around random places, as characters and tags.

    Half of the phone numbers lose their plus sign, so that the tagger also learns
    numbers that are written without it.
    """
    r, x, y = np.random.default_rng(seed), [], []
    for text, labelled in zip(texts, spans, strict=True):
        classes, tags = character_classes(text).copy(), np.zeros(len(text), np.uint8)
        for kind, a, b in labelled:
            tags[a:b] = kind + 1
            if KINDS[kind] == "phone" and r.random() < 0.5:
                classes[a], tags[a] = _CLASS_OF[32], 0
        places = [a for _, a, _ in labelled] + [int(r.integers(0, max(1, len(text))))]
        for place in places[:20]:
            begin = max(0, place - int(r.integers(0, TRAINING_WINDOW - 10)))
            part = slice(begin, begin + TRAINING_WINDOW)
            fill = (0, TRAINING_WINDOW - len(classes[part]))
            x.append(np.pad(classes[part], fill))
            y.append(np.pad(tags[part], fill))
    return np.array(x).reshape(-1, TRAINING_WINDOW), np.array(y, int).reshape(-1, TRAINING_WINDOW)


def fit_tagger(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id",
               texts: int = TRAINING_TEXTS) -> SpanTagger:
    """Train a tagger on at most ``texts`` documents, labelled by the exact patterns."""
    kept = (docs.where(F.length(text_column).between(1, 20_000)).select(id_column, text_column)
            .orderBy(F.xxhash64(id_column), id_column).limit(texts).collect())
    sample = [r[1] for r in kept]
    tagger = SpanTagger()
    x, y = training_windows(sample, [pattern_spans(t) for t in sample])
    if len(x):
        tagger.fit(x, y)
    return tagger


def _likely(text: str, span: Span, known: list[Span]) -> bool:
    """True for a tagged span that is new and holds what its kind cannot lack."""
    kind, a, b = span
    if any(a < end and start < b for _, start, end in known):
        return False
    return "@" in text[a:b] if kind == 0 else len(_DIGIT.findall(text[a:b])) >= (4, 16, 8)[kind - 1]


def find_personal_data(docs: DataFrame, tagger: SpanTagger, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Personal data of every whole text.

    Returns per row: id, counts ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` of the exact
    patterns, ``base_sha256`` of their spans, ``spans`` (``kind:start:end`` in code points, by
    kind, then start) and ``n_likely``. Spans that only the tagger found have kinds
    ``likely_email`` and so on, after the others. A null text counts as empty: no spans.
    Repeated rows and null ids are kept; an empty table gives an empty result.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tagger)
    id_type = docs.schema[id_column].dataType.simpleString()
    names = [id_column, *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_likely"]
    schema = f"`{id_column}` {id_type}, " + ", ".join(
        f"{n} {'string' if n in ('base_sha256', 'spans') else 'long'}" for n in names[1:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [t.as_py() or "" for t in part.column(1)]
                rows = []
                for text, tagged in zip(texts, shipped.value.spans(texts), strict=True):
                    known = pattern_spans(text)
                    likely = sorted(s for s in tagged if _likely(text, s, known))
                    base = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in known)
                    more = ",".join(f"likely_{KINDS[k]}:{a}:{b}" for k, a, b in likely)
                    rows.append((*(sum(s[0] == k for s in known) for k in range(len(KINDS))),
                                 hashlib.sha256(base.encode()).hexdigest(),
                                 ",".join(filter(None, (base, more))), len(likely)))
                types = [pa.int64()] * len(KINDS) + [pa.string(), pa.string(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a tagger trained on a sample of them."""
    docs = read_table(spark, tables_dir, "documents")
    return find_personal_data(docs, fit_tagger(docs))
