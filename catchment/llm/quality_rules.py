"""Quality filtering by rules that people can read: fixed limits, then a learned decision list.

Statistics of a document's words and lines come from whole texts.  The list is learned from
labelled documents by sequential covering: a rule (a conjunction of thresholds) grows while it
gains information on two thirds of the rows, is pruned on the other third, and is kept if it is
precise there; the rows it covers are set aside and the next rule is grown.  The result is one
ordered ``CASE`` expression that Spark evaluates beside the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from catchment.llm.frames import map_texts
from catchment.llm.words import Words, mix, segment_hashes
from catchment.sql import lit, q, run

SYMBOLS = b"#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Measures the learned rules may test, as SQL over the statistics.  All are ratios, so a rule means
# the same for short and long documents.
MEASURES = {
    "mean_word_length": "word_chars / nullif(n_words, 0)",
    "symbols_per_word": "n_symbols / nullif(n_words, 0)",
    "dup_lines_per_word": "n_dup_lines / nullif(n_words, 0)",
    "repeated_share": "n_repeat_words / nullif(n_words, 0)",
    "upper_share": "n_upper / nullif(n_letters, 0)",
    "marks_per_word": "n_marks / nullif(n_words, 0)",
    "digits_per_word": "n_digits / nullif(n_words, 0)",
}


def _lookup(codes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(codes)] = 1
    return table


_SYMBOL, _UPPER, _LETTER = _lookup(SYMBOLS), _lookup(range(65, 91)), _lookup([*range(65, 91), *range(97, 123)])
_MARK, _DIGIT = _lookup(b"!?;:\"()[]{}/\\=+_~^`@"), _lookup(range(48, 58))
_CHARACTER = _lookup([*range(0, 128), *range(192, 256)])  # first bytes of UTF-8 characters


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text (NULL: none), over all of its words."""
    w = Words.of(texts)
    n = len(w.text_starts)

    def per_text(table: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(table[w.data]))
        return total[w.text_ends] - total[w.text_starts]

    solid = np.zeros(len(w.data) + 1, np.int64)
    np.add.at(solid, w.starts, 1)
    np.subtract.at(solid, w.ends, 1)
    solid = np.cumsum(solid[:-1])
    chars = np.append(0, np.cumsum(_CHARACTER[w.data] * solid))

    # Words inside windows of three that occur twice or more in their text.
    at, windows = w.windows(3)
    twice = _repeated(windows, w.doc[at])[0]
    covered = np.zeros(len(w.starts), bool)
    for i in range(3):
        covered[at[twice] + i] = True

    # Lines that hold a word and equal an earlier line of their text.
    breaks = np.flatnonzero(w.data == 10)
    starts = np.union1d(w.text_starts[w.text_ends > w.text_starts], breaks + 1)
    starts = starts[starts < len(w.data)]
    ends = np.append(starts[1:], len(w.data))
    ends = ends - ((ends > starts) & (w.data[np.maximum(ends - 1, 0)] == 10))
    filled = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_doc = np.searchsorted(w.text_starts, starts, "right") - 1
    later = _repeated(segment_hashes(w.data, starts, ends), line_doc)[1]
    return {
        "n_words": w.counts.astype(np.int64),
        "word_chars": chars[w.text_ends] - chars[w.text_starts],
        "n_symbols": per_text(_SYMBOL),
        "n_dup_lines": np.bincount(line_doc[later], minlength=n),
        "n_repeat_words": np.bincount(w.doc[covered], minlength=n),
        "n_upper": per_text(_UPPER), "n_letters": per_text(_LETTER),
        "n_marks": per_text(_MARK), "n_digits": per_text(_DIGIT),
    }


def _repeated(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur twice or more in their document, and which are not the first of theirs."""
    keys = mix(hashes + mix(doc.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    every, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    every[order[1:][same]] = every[order[:-1][same]] = True
    return every, later


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics of :func:`statistics`; input columns with their names are replaced."""
    names = [*STATISTICS, "n_upper", "n_letters", "n_marks", "n_digits"]

    def make(texts: pa.Array) -> list[pa.Array]:
        found = statistics(texts)
        return [pa.array(found[c], pa.int64()) for c in names]

    return map_texts(df, text, [T.StructField(c, T.LongType()) for c in names], make)


def base_failed_sql(min_words: int = 50, repeat_percent: int = 50) -> str:
    return f"(n_words < {int(min_words)} OR 100 * n_repeat_words > {int(repeat_percent)} * n_words)"


@dataclass(frozen=True)
class Rule:
    """Rejects a document when all conditions (measure, '>' or '<=', threshold) hold."""

    conditions: tuple[tuple[str, str, float], ...]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        hit = np.ones(len(rows), bool)
        for name, sign, value in self.conditions:
            hit &= (rows[name] > value if sign == ">" else rows[name] <= value).to_numpy()
        return hit

    def sql(self) -> str:
        return " AND ".join(f"{MEASURES[name]} {sign} {lit(float(value))}" for name, sign, value in self.conditions)


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, max_rules: int = 12, max_conditions: int = 4,
                min_precision: float = 0.9, seed: int = 7) -> list[Rule]:
    """An ordered list of rules that cover bad rows; empty where the labels hold only one class.

    ``rows`` has a column per measure.  A rule must reach ``min_precision`` on the pruning third, so
    that good documents stay.
    """
    part = np.random.default_rng(seed).random(len(rows)) < 2 / 3
    grow, grow_bad, prune, prune_bad = rows[part], bad[part], rows[~part], bad[~part]
    rules: list[Rule] = []
    while len(rules) < max_rules and grow_bad.any() and prune_bad.any():
        rule = _grow(grow, grow_bad, max_conditions)
        # Pruning drops last conditions while the rule separates no worse on unseen rows.
        shorter = [Rule(rule.conditions[:n]) for n in range(1, len(rule.conditions) + 1)]
        rule = max(shorter, key=lambda r: _worth(r.covers(prune), prune_bad), default=rule)
        hit = rule.covers(prune)
        if not rule.conditions or not hit.any() or prune_bad[hit].mean() < min_precision:
            break
        rules.append(rule)
        left, prune_left = ~rule.covers(grow), ~hit
        grow, grow_bad, prune, prune_bad = grow[left], grow_bad[left], prune[prune_left], prune_bad[prune_left]
    return rules


def _worth(hit: np.ndarray, bad: np.ndarray) -> float:
    p, n = int(bad[hit].sum()), int((~bad[hit]).sum())
    return (p - n) / (p + n) if p + n else -1.0


def _grow(rows: pd.DataFrame, bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the highest information gain until no good row is covered."""
    conditions: list[tuple[str, str, float]] = []
    hit = np.ones(len(rows), bool)
    while len(conditions) < max_conditions and (~bad[hit]).any():
        best = (1e-9, None)
        p0, n0 = bad[hit].sum(), hit.sum()
        for name in rows.columns:
            values, labels = rows[name].to_numpy()[hit], bad[hit]
            order = np.argsort(values, kind="stable")
            values, labels = values[order], labels[order].astype(float)
            cut = np.flatnonzero(values[1:] > values[:-1])
            if not len(cut):
                continue
            below_p, below = np.cumsum(labels)[cut], cut + 1.0
            for sign, p, n in (("<=", below_p, below), (">", p0 - below_p, n0 - below)):
                gain = p * (np.log2(np.maximum(p, 1e-9) / n) - np.log2(p0 / n0))
                i = int(np.argmax(gain))
                if gain[i] > best[0]:
                    best = (float(gain[i]), (name, sign, float((values[cut[i]] + values[cut[i] + 1]) / 2)))
        if best[1] is None:
            break
        conditions.append(best[1])
        hit = Rule(tuple(conditions)).covers(rows)
    return Rule(tuple(conditions))


def labelled_measures(df: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text",
                      most: int = 20_000) -> tuple[pd.DataFrame, np.ndarray]:
    """Measures and badness (label 0) of at most ``most`` labelled documents, chosen by a hash of the key.

    Documents that fail the fixed limits, and rows without a key or label, are left out."""
    chosen = run(f"SELECT {q(key)} AS _key, min({q(label)}) AS _label FROM {{l}} WHERE {q(key)} IS NOT NULL "
                 f"AND {q(label)} IS NOT NULL GROUP BY {q(key)} ORDER BY xxhash64({q(key)}), {q(key)} LIMIT {int(most)}",
                 l=labels)
    texts = run(f"SELECT /*+ BROADCAST(l) */ l._label, d.{q(text)} AS _text FROM {{d}} d JOIN {{l}} l "
                f"ON d.{q(key)} = l._key", d=df, l=chosen)
    measures = ", ".join(f"coalesce({sql}, 0D) AS {name}" for name, sql in MEASURES.items())
    # Repeated keys may match more rows than there are labels, so the bound holds for the result too.
    rows = run(f"SELECT _label, {measures} FROM {{t}} WHERE NOT {base_failed_sql()} LIMIT {2 * int(most)}",
               t=with_statistics(texts, "_text")).toPandas()
    return rows.drop(columns="_label"), (rows["_label"] == 0).to_numpy()


def rules_sql(rules: list[Rule]) -> str:
    """The number of the first rule that rejects a document, or NULL."""
    return "CASE " + " ".join(f"WHEN {r.sql()} THEN {i}" for i, r in enumerate(rules, 1)) + " END" if rules else "CAST(NULL AS INT)"


def judge_quality(df: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """Add the statistics, ``base_failed``, ``rule`` (the first learned rule that rejects the document,
    from 1) and ``kept``.

    Texts without words fail the fixed limits.  Every row is judged by its own text, so repeated rows
    get equal verdicts.  Input columns with the names above are replaced.
    """
    from catchment.llm.frames import without

    rows = with_statistics(without(df, ["base_failed", "rule", "kept"]), text)
    judged = run(f"SELECT *, {base_failed_sql()} AS base_failed, {rules_sql(rules)} AS rule FROM {{t}}", t=rows)
    return run("SELECT *, NOT base_failed AND rule IS NULL AS kept FROM {t}", t=judged)
