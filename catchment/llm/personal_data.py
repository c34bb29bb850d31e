"""Personal data in texts: fixed patterns, and a linear-chain conditional random field.

The field labels words by their shape (letters, digits and marks in order) and by the shapes beside
them, so it also finds data whose form a pattern does not foresee, such as a phone number without a
country code.  It is trained from a small labelled table and decoded by Viterbi for many windows of
words at once in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from catchment.llm.frames import map_texts
from catchment.llm.spans import Span, SpanIndex, code_points, digest, written
from catchment.sql import q, run

KINDS = ["email", "ip", "card", "phone"]
TAGS = ["O", *KINDS]

LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(rb"[0-9]")
ADDRESS = re.compile(rb"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])")
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_MARKED = re.compile(r"(\w+)\[([^\]]*)\]|[^\s]+")  # kind[data] or a word, in labelled examples
MARGIN = 3  # words beside one with a digit or an at sign
BLOCK = 64  # words of a long window that are tagged in step with other windows or blocks


def passes_luhn(digits: bytes) -> bool:
    """The check digit rule of card numbers: every second digit from the right counts double."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        d -= 48
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def plausible(kind: str, found: bytes) -> bool:
    """Whether data that looks like ``kind`` by its shape can be such: an address has a part on each side
    of its at sign, an IP address four numbers up to 255, a card number a right check digit."""
    if kind == "email":
        return re.search(rb"[^@]@[^@]", found) is not None
    if kind == "ip":
        numbers = ADDRESS.search(found)
        return numbers is not None and all(int(p) <= 255 for p in numbers[0].split(b"."))
    digits = b"".join(DIGIT.findall(found))
    if kind == "phone":
        return 6 <= len(digits) <= 15
    book = len(digits) == 13 and digits.startswith((b"978", b"979"))
    return 13 <= len(digits) <= 19 and not book and passes_luhn(digits)


def base_spans(data: bytes) -> list[Span]:
    """Byte spans of the fixed patterns, by kind, then start."""
    found: list[Span] = []
    floor = 0
    for m in DOMAIN.finditer(data) if b"@" in data else ():
        start = floor + len(data[floor:m.start()].rstrip(LOCAL))  # each address starts as far left as it can
        if start < m.start():
            found.append(("email", start, m.end()))
            floor = m.end()
        else:
            floor = m.start() + 1
    if DIGIT.search(data):
        found += [("ip", *m.span()) for m in IP.finditer(data)
                  if all(len(p.lstrip(b"0")) < 4 and int(p.lstrip(b"0") or b"0") <= 255 for p in m[0].split(b"."))]
        for m in CARD.finditer(data):
            if m.end() - m.start() >= 13:
                digits = m[0].replace(b" ", b"").replace(b"-", b"")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append(("card", *m.span()))
        if b"+" in data:
            found += [("phone", *m.span()) for m in PHONE.finditer(data) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return found


# --- words and their shapes -------------------------------------------------------------------------

_CLASSES = bytes(57 if 48 <= b < 58 else 65 if 65 <= b < 91 else 97 if 97 <= b < 123 or b > 127 else b for b in range(256))
_RUN = re.compile(rb"([Aa9])\1+")


def shape_features(word: bytes) -> list[str]:
    """Names of the features of a word: its shape with runs shortened, its ends and its digit count."""
    raw = word.translate(_CLASSES)
    core = raw.rstrip(b",.;:!?|")
    shape = _RUN.sub(rb"\1", core)[:16].decode()
    digits = raw.count(b"9")
    size = next(i for i, most in enumerate((0, 2, 3, 4, 8, 12, 19, 1 << 60)) if digits <= most)
    return [f"shape={shape}", f"digits={size}", f"first={shape[:1]}", f"last={shape[-1:]}", f"at={b'@' in raw}"]


@dataclass
class Tagger:
    """Weights per feature for the word itself and for its neighbours, and of tag transitions."""

    features: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = None  # place (self, left, right) x feature x tag
    moves: np.ndarray = None

    def __post_init__(self):
        self.known: dict[bytes, np.ndarray] = {}

    def scores(self, word: bytes) -> np.ndarray:
        """Place x tag scores of a word, remembered by shape."""
        key = word.translate(_CLASSES)
        if key not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            at = [self.features[f] for f in shape_features(word) if f in self.features]
            self.known[key] = self.weights[:, at].sum(1)
        return self.known[key]

    def emissions(self, windows: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Window x word x tag scores, padded, and the windows' lengths."""
        lengths = np.array([len(w) for w in windows])
        out = np.zeros((len(windows), lengths.max(), len(TAGS)))
        for i, window in enumerate(windows):
            s = np.stack([self.scores(w) for w in window])
            out[i, :len(window)] = s[:, 0]
            out[i, 1:len(window)] += s[:-1, 1]
            out[i, :len(window) - 1] += s[1:, 2]
        return out, lengths

    def tag(self, windows: list[list[bytes]]) -> list[np.ndarray]:
        """The best tag sequence of each window; a long one does not widen the others."""
        short = iter(self.tag_together([w for w in windows if len(w) <= BLOCK]))
        return [next(short) if len(w) <= BLOCK else self.tag_long(w) for w in windows]

    def tag_long(self, window: list[bytes]) -> np.ndarray:
        """The best tag sequence of one window of any length.

        Its blocks are decoded at once, for each tag that may stand before them.  The best tags at the
        block ends then follow from block to block, so the result is that of the whole window."""
        n, k = len(window), len(TAGS)
        count = -(-n // BLOCK)
        e = np.zeros((count * BLOCK, k))
        for lo in range(0, n, 1 << 16):  # with a neighbour on each side
            hi, before = min(n, lo + (1 << 16)), min(lo, 1)
            e[lo:hi] = self.emissions([window[lo - before:hi + 1]])[0][0, before:before + hi - lo]
        e = e.reshape(count, BLOCK, k)
        lengths = np.minimum(BLOCK, n - np.arange(count) * BLOCK)
        best, back = self.moves + e[:, 0, None], []  # block x tag before it x last tag
        best[0] = e[0, 0]
        for t in range(1, BLOCK):
            options = best[..., None] + self.moves
            inside = (t < lengths)[:, None, None]
            back.append(np.where(inside, options.argmax(2), np.arange(k)).astype(np.int8))
            best = np.where(inside, options.max(2) + e[:, t, None], best)
        total, came = np.zeros(k), []
        for block in best:
            options = total[:, None] + block
            came.append(options.argmax(0))
            total = options.max(0)
        ends = [int(total.argmax())]
        for step in reversed(came):
            ends.append(int(step[ends[-1]]))
        ends = np.array(ends[::-1])  # the tag before each block, and the last one
        tags = [ends[1:]]
        for step in reversed(back):
            tags.append(step[np.arange(count), ends[:-1], tags[-1]])
        return np.stack(tags[::-1], 1).ravel()[:n]

    def tag_together(self, windows: list[list[bytes]]) -> list[np.ndarray]:
        """The best tag sequence of each window (Viterbi over all windows at once)."""
        if not windows:
            return []
        e, lengths = self.emissions(windows)
        best, back = e[:, 0], []
        for t in range(1, e.shape[1]):
            options = best[:, :, None] + self.moves
            inside = (t < lengths)[:, None]
            back.append(np.where(inside, options.argmax(1), np.arange(len(TAGS))))
            best = np.where(inside, options.max(1) + e[:, t], best)
        tags = [best.argmax(1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(windows)), tags[-1]])
        path = np.stack(tags[::-1], 1)
        return [path[i, :n] for i, n in enumerate(lengths)]


def train_tagger(windows: list[list[bytes]], tags: list[list[int]], steps: int = 200, rate: float = 0.1,
                 penalty: float = 1e-3) -> Tagger:
    """Maximise the conditional likelihood of the labelled windows (forward-backward, Adam steps).

    Without windows the tagger labels nothing."""
    model = Tagger()
    names = sorted({f for w in windows for word in w for f in shape_features(word)})
    model.features = {f: i for i, f in enumerate(names)}
    k = len(TAGS)
    model.weights, model.moves = np.zeros((3, len(names), k)), np.zeros((k, k))
    if not windows:
        model.moves[:, 0] = 1.0
        return model
    n, longest = len(windows), max(map(len, windows))
    lengths = np.array([len(w) for w in windows])
    slots = len(shape_features(b"x"))
    at = np.full((n, longest + 2, slots), len(names))  # a padded word has the feature after the last
    gold = np.zeros((n, longest), np.int64)
    for i, window in enumerate(windows):
        at[i, 1:len(window) + 1] = [[model.features[f] for f in shape_features(w)] for w in window]
        gold[i, :len(window)] = tags[i]
    inside = np.arange(longest) < lengths[:, None]
    target = np.eye(k)[gold] * inside[..., None]
    pairs = inside[:, 1:]
    gold_moves = np.zeros((k, k))
    np.add.at(gold_moves, (gold[:, :-1][pairs], gold[:, 1:][pairs]), 1)
    places = [at[:, 1:-1], at[:, :-2], at[:, 2:]]
    real = [at_p[inside] for at_p in places]  # without the padding
    params = [np.zeros((3, len(names) + 1, k)), np.zeros((k, k))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        w, moves = params
        e = sum(w[p][at_p].sum(2) for p, at_p in enumerate(places))
        seen, expected_moves = _marginals(e, moves, inside)
        error = target - seen * inside[..., None]
        grad = np.zeros_like(w)
        for p, at_p in enumerate(real):
            for s in range(slots):
                np.add.at(grad[p], at_p[:, s], error[inside])
        grads = [grad / n - penalty * w, (gold_moves - expected_moves) / n - penalty * moves]
        grads[0][:, -1] = 0
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            params[i] = params[i] + rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    model.weights, model.moves = params[0][:, :-1], params[1]
    return model


def _marginals(e: np.ndarray, moves: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities per word and expected transition counts, scaled at each word."""
    n, longest, k = e.shape
    local, step = np.exp(e - e.max(2, keepdims=True)), np.exp(moves)
    ahead, behind = np.zeros_like(e), np.ones_like(e)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, longest):
        a = ahead[:, t - 1] @ step * local[:, t]
        ahead[:, t] = a / a.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        b = (behind[:, t + 1] * local[:, t + 1]) @ step.T
        behind[:, t] = np.where(inside[:, t + 1, None], b / b.sum(1, keepdims=True), 1.0)
    seen = ahead * behind
    seen /= seen.sum(2, keepdims=True)
    both = ahead[:, :-1, :, None] * step * (local[:, 1:] * behind[:, 1:])[:, :, None, :]
    both /= both.sum((2, 3), keepdims=True)
    return seen, (both * inside[:, 1:, None, None]).sum((0, 1))


# --- windows, labels and spans ----------------------------------------------------------------------

_HINT = re.compile(rb"[0-9@]")


def hinted_windows(data: bytes) -> list[list[tuple[int, int]]]:
    """Runs of words around those with a digit or an at sign, which all kinds of data here have."""
    if not _HINT.search(data):
        return []
    words = [m.span() for m in WORD.finditer(data)]
    near = np.zeros(len(words) + 1, np.int64)
    for i, (a, b) in enumerate(words):
        if _HINT.search(data, a, b):
            near[max(0, i - MARGIN)] += 1
            near[min(len(words), i + MARGIN + 1)] -= 1
    inside = np.flatnonzero(np.cumsum(near)[:-1] > 0)
    runs = np.split(inside, np.flatnonzero(np.diff(inside) > 1) + 1) if len(inside) else []
    return [[words[i] for i in r] for r in runs]


def labelled_windows(df: DataFrame, text: str = "text", most: int = 4000) -> DataFrame:
    """At most ``most`` windows (``words``, ``tags``) labelled by the fixed patterns, chosen by hash."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, tags = [], []
            for data in batch.column(0).cast(pa.large_binary()).to_pylist():
                # Training pads all windows to the longest, so long ones are cut.
                windows = [w[lo:lo + BLOCK] for w in hinted_windows(data or b"") for lo in range(0, len(w), BLOCK)]
                spans = base_spans(data) if windows else []
                found = [(TAGS.index(k), SpanIndex([s for s in spans if s[0] == k])) for k in KINDS]
                for window in windows:
                    words.append([data[a:b][:64] for a, b in window])
                    tags.append([next((tag for tag, known in found if known.touches(a, b)), 0) for a, b in window])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.binary())), pa.array(tags, pa.list_(pa.int32()))],
                                             names=["words", "tags"])

    rows = run(f"SELECT {q(text)} AS t FROM {{d}} WHERE {q(text)} RLIKE '[0-9@]'", d=df).mapInArrow(
        label, "words array<binary>, tags array<int>")
    return run(f"SELECT * FROM {{r}} ORDER BY xxhash64(words), words LIMIT {int(most)}", r=rows)


def examples() -> tuple[list[list[bytes]], list[list[int]]]:
    """The labelled examples that come with the library: forms that the fixed patterns miss, and
    ordinary numbers."""
    windows, tags = [], []
    for line in files("catchment.llm").joinpath("personal_examples.txt").read_text("utf-8").splitlines():
        if line.startswith("#"):
            continue
        words, marks = [], []
        for m in _MARKED.finditer(line):
            part = (m[2] or m[0]).encode().split()
            words += part
            marks += [TAGS.index(m[1]) if m[1] else 0] * len(part)
        windows.append(words)
        tags.append(marks)
    return windows, tags


def train_from(labelled: DataFrame, repeat: int = 10) -> Tagger:
    """Train from a small table of ``words`` and ``tags`` (numbers into ``TAGS``), and from the
    library's examples, which count ``repeat`` times."""
    table = labelled.toArrow()
    windows, tags = examples()
    return train_tagger(table["words"].to_pylist() + windows * repeat, table["tags"].to_pylist() + tags * repeat)


def find_personal(datas: list[bytes], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """Per text: the fixed patterns' spans and all spans, in code points, by kind, then start."""
    windows = [(i, w) for i, data in enumerate(datas) for w in hinted_windows(data)]
    base = [base_spans(data) for data in datas]
    known = [SpanIndex(spans) for spans in base]
    extra: list[list[Span]] = [[] for _ in datas]
    for lo in range(0, len(windows), 2000):
        part = windows[lo:lo + 2000]
        for (i, window), tags in zip(part, tagger.tag([[datas[i][a:b] for a, b in w] for i, w in part])):
            at = 0
            while at < len(window):
                end = at + 1
                while end < len(window) and tags[end] == tags[at]:
                    end += 1
                if tags[at]:
                    start, stop = window[at][0], window[end - 1][1]
                    stop -= len(datas[i][start:stop]) - len(datas[i][start:stop].rstrip(b",.;:!?|"))
                    # The fixed patterns own what they overlap.
                    if not known[i].touches(start, stop) and plausible(TAGS[tags[at]], datas[i][start:stop]):
                        extra[i].append((TAGS[tags[at]], start, stop))
                at = end
    out = []
    for data, b, x in zip(datas, base, extra):
        spans = code_points(data, b + x)
        out.append((spans[:len(b)], sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def scan_personal(df: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` and ``spans``.

    Counts and ``base_sha256`` cover the fixed patterns.  ``spans`` holds these and the tagger's as
    ``kind:start:end`` in code points (end exclusive), by kind, then start, joined by commas.  NULL and
    empty texts hold none.  Input columns with the names above are replaced; repeated rows are
    scanned each.
    """
    def make(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for base, spans in find_personal([d or b"" for d in texts.cast(pa.large_binary()).to_pylist()], tagger):
            kinds = [k for k, _, _ in base]
            rows.append((*map(kinds.count, KINDS), digest(base), written(spans)))
        columns = list(zip(*rows))
        return [*(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])]

    fields = [T.StructField(f"n_{k}", T.LongType()) for k in KINDS]
    return map_texts(df, text, [*fields, T.StructField("base_sha256", T.StringType()),
                                T.StructField("spans", T.StringType())], make)


def mask_personal(df: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Replace personal data in the text column by its kind in angle brackets, such as ``<email>``.

    Other columns and texts without personal data are returned unchanged; NULL stays NULL."""
    def make(texts: pa.Array) -> list[pa.Array]:
        values = texts.to_pylist()
        out = []
        for value, (_, spans) in zip(values, find_personal([(v or "").encode() for v in values], tagger)):
            if spans:
                kept, at = [], 0
                for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                    if start >= at:
                        kept += [value[at:start], f"<{kind}>"]
                    at = max(at, end)
                value = "".join([*kept, value[at:]])
            out.append(value)
        return [pa.array(out, pa.string())]

    return map_texts(df.withColumnRenamed(text, "_whole"), "_whole", [T.StructField(text, T.StringType())],
                     make).select(*[f"`{c}`" for c in df.columns])
