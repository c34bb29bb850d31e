"""Groups of near-duplicate texts by an exact Jaccard join on word shingles.

Two texts link when their sets of five-word shingles overlap by three quarters of their union.  Such
texts share many shingles among the first of each set in any common order, so only these prefixes are
compared.  A longer prefix demands more shared entries, which costs more reading but leaves fewer
candidates; each text gets the length with the lowest estimated cost.

1. ``possible_texts`` drops texts that cannot link with any other, from prefixes in hash order.
2. ``rare_first`` orders the shingles of the others by how many texts hold them.
3. ``link_groups`` compares each text with one central text of its shingles first.  What is linked
   counts as one group from then on, so a group of copies never turns into all of its pairs.  Then,
   for every two groups that share enough prefix entries, ``possible_links`` rules out most members by
   one comparison with what a group holds in common; the rest are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from catchment.llm.components import connected_components
from catchment.llm.frames import saved, slices, without
from catchment.llm.words import Words, mix, segment_hashes
from catchment.sql import q, run

SHINGLE = 5
PERCENT = 75
MOST_MATCHES = 16  # prefix entries that a candidate may have to share
HUB_ROUNDS = 3


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in rising order, end to end, and the sets' sizes.

    A text with fewer than five words has its whole word sequence as one shingle; one without words
    has none."""
    w = Words.of(texts, lower=True)
    at, hashes = w.windows(SHINGLE)
    doc = w.doc[at]
    short = np.flatnonzero((w.counts > 0) & (w.counts < SHINGLE))
    if len(short):
        rows = np.flatnonzero(np.isin(w.doc, short))
        sizes = w.counts[short]
        ends = np.cumsum(sizes * 8)
        whole = segment_hashes(w.hashes[rows].view(np.uint8), ends - sizes * 8, ends)
        doc, hashes = np.concatenate([doc, short]), np.concatenate([hashes, whole])
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(doc[order], kind="stable")]
    doc, hashes = doc[order], hashes[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])) if len(doc) else np.zeros(0, bool)
    return hashes[new], np.bincount(doc[new], minlength=len(w.counts))


def least_overlap(sizes: np.ndarray) -> np.ndarray:
    """Shingles that a set of this size shares with any set it links to, at least."""
    return -(-sizes * PERCENT // 100)


def first_of_each(sizes: np.ndarray, take: np.ndarray) -> np.ndarray:
    """Positions of the first ``take`` entries of each group in a flat array."""
    starts = np.cumsum(sizes) - sizes
    at = np.repeat(starts - (np.cumsum(take) - take), take)
    at += np.arange(len(at))
    return at


def possible_texts(texts: DataFrame, parts: int) -> DataFrame:
    """``text_key``, ``n`` and ``possible`` of each distinct text (``text_key``, ``text``).

    In hash order, linked texts share an eighth of their size among the first three eighths of their
    shingles.  Shingles travel packed, and one that a batch holds more than once travels once."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "shingles", "owners", "text_key", "owner", "n", "shared"]
        for batch in batches:
            for lo, hi in slices(batch.column(1), 2 << 20):
                part = batch.slice(lo, hi - lo)
                keys = part.column(0).to_pylist()
                fresh = pa.array(list({k: i for i, k in enumerate(keys)}.values()), pa.int64())
                part = part.take(fresh)
                hashes, sizes = shingle_sets(part.column(1))
                take = np.minimum(sizes, sizes - least_overlap(sizes) + matches_needed(sizes))
                shingles = hashes[first_of_each(sizes, take)]
                owner = np.array([int.from_bytes(k[:8], "little", signed=True) for k in part.column(0).to_pylist()], np.int64)
                row = np.repeat(np.arange(len(sizes)), take)
                order = np.argsort(shingles, kind="stable")
                shingles, row = shingles[order], row[order]
                first = np.append(True, shingles[1:] != shingles[:-1]) if len(shingles) else np.zeros(0, bool)
                alone = first & np.append(first[1:], True)
                shared = np.bincount(row[~alone], minlength=len(sizes))
                n = len(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(n) % parts, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()),
                     part.column(0), pa.array(owner), pa.array(sizes, pa.int64()), pa.array(shared, pa.int64())], names=names)
                sent, of = shingles[first], np.where(alone[first], owner[row[first]], 0)
                to = (mix(sent) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(to, kind="stable")
                cuts = np.searchsorted(to[order], np.arange(parts + 1))
                sent, of = sent[order], of[order]
                blocks = [(p, sent[a:b].tobytes(), of[a:b].tobytes()) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                if blocks:
                    m = len(blocks)
                    p, s, o = zip(*blocks)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(p, pa.int32()), pa.array(s, pa.binary()), pa.array(o, pa.binary()), pa.nulls(m, pa.binary()),
                         pa.nulls(m, pa.int64()), pa.nulls(m, pa.int64()), pa.nulls(m, pa.int64())], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["text_key", "owner", "n", "shared"]
        shingles, owners = [], []
        for batch in batches:
            told = batch.filter(batch.column(3).is_valid())
            yield pa.RecordBatch.from_arrays(told.columns[3:], names=names)
            packed = batch.filter(batch.column(1).is_valid())
            shingles += [np.frombuffer(x, np.uint64) for x in packed.column(1).to_pylist()]
            owners += [np.frombuffer(x, np.int64) for x in packed.column(2).to_pylist()]
        if shingles:
            s, o = np.concatenate(shingles), np.concatenate(owners)
            order = np.argsort(s, kind="stable")
            s, o = s[order], o[order]
            new = np.append(True, s[1:] != s[:-1])
            starts = np.flatnonzero(new)
            # Another owner than the first one, or the mark 0 for several, makes a shingle shared.
            low, high = np.minimum.reduceat(o, starts), np.maximum.reduceat(o, starts)
            none = np.maximum.reduceat((o == 0).astype(np.int8), starts) > 0
            many = np.repeat((low != high) | none, np.diff(np.append(starts, len(s))))
            found, n = np.unique(o[many & (o != 0)], return_counts=True)
            k = len(found)
            yield pa.RecordBatch.from_arrays([pa.nulls(k, pa.binary()), pa.array(found), pa.nulls(k, pa.int64()),
                                              pa.array(n, pa.int64())], names=names)

    sent = texts.mapInArrow(send, "part int, shingles binary, owners binary, text_key binary, owner long, n long, shared long")
    counted = sent.repartition(parts, "part").mapInArrow(count, "text_key binary, owner long, n long, shared long")
    # A text in several batches counts its local matches once in each; more can only keep it.
    return run("""
      SELECT t.text_key, t.n, t.n > 0 AND s.shared >= greatest(1, t.n div 8) AS possible
      FROM (SELECT text_key, any_value(owner) AS owner, any_value(n) AS n FROM {c} WHERE text_key IS NOT NULL GROUP BY text_key) t
      JOIN (SELECT owner, sum(shared) AS shared FROM {c} GROUP BY owner) s ON t.owner = s.owner""", c=saved(counted, "shingle-matches"))


def matches_needed(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(1, sizes // 8)


def rare_first(texts: DataFrame) -> DataFrame:
    """``id``, ``text_key``, ``n``, ``shingles`` (those that other texts hold, the rarest first) and the
    adaptive prefix: ``need`` and ``prefix``.  Texts that share under three quarters are gone."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(1), 2 << 20):
                part = batch.slice(lo, hi - lo)
                hashes, sizes = shingle_sets(part.column(1))
                offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), lists],
                                                 names=["text_key", "n", "shingles"])

    numbered = saved(run("SELECT monotonically_increasing_id() AS id, * FROM {s}",
                         s=texts.mapInArrow(sets, "text_key binary, n long, shingles array<long>")), "shingle-sets")
    ordered = run(f"""
      WITH held AS (SELECT id, n, shingle FROM {{s}} LATERAL VIEW explode(shingles) e AS shingle),
           common AS (SELECT shingle, count(1) AS texts FROM held GROUP BY shingle HAVING count(1) > 1)
      SELECT h.id, any_value(h.n) AS n, array_sort(collect_list(struct(c.texts, h.shingle))) AS ranked
      FROM held h JOIN common c ON h.shingle = c.shingle GROUP BY h.id
      HAVING 100 * count(1) >= {PERCENT} * any_value(h.n)""", s=numbered)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needs, lengths = [], []
            ranked = batch.column(2)
            texts = ranked.flatten().field(0).to_numpy()
            offsets = np.append(0, np.cumsum(ranked.value_lengths().to_numpy()))
            for n, a, b in zip(batch.column(1).to_numpy(), offsets, offsets[1:]):
                need, length = adaptive_prefix(int(n), texts[a:b])
                needs.append(need)
                lengths.append(length)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(needs, pa.int32()), pa.array(lengths, pa.int32())],
                                             names=["id", "n", "ranked", "need", "length"])

    chosen = ordered.mapInArrow(choose, "id long, n long, ranked array<struct<texts: long, shingle: long>>, need int, length int")
    chosen = saved(run("SELECT id, n, ranked.shingle AS shingles, need, slice(ranked.shingle, 1, length) AS prefix FROM {c}",
                       c=chosen), "ranked-shingles")
    return run("SELECT c.*, s.text_key FROM {c} c JOIN {s} s ON c.id = s.id", c=chosen, s=numbered.select("id", "text_key"))


def adaptive_prefix(n: int, texts: np.ndarray) -> tuple[int, int]:
    """Matches to demand and the prefix length among the shared shingles (``texts``: how many texts hold
    each, rising) of a set with ``n`` shingles.

    Reading costs the texts listed under the prefix.  Candidates are estimated as an ``m``-th of them
    with ``m`` matches demanded, or as the longest list where copies of one text fill all lists; each
    costs a comparison of about ``n`` shingles."""
    alone = n - len(texts)
    least = -(-n * PERCENT // 100)
    matches = np.arange(1, min(MOST_MATCHES, least) + 1)
    lengths = np.minimum(n, n - least + matches) - alone
    lengths = np.maximum(lengths, 0)
    listed, longest = np.append(0, np.cumsum(texts))[lengths], np.append(0, texts)[lengths]
    best = int(np.argmin(listed + np.minimum(listed / matches, longest) * n / 16))
    return int(matches[best]), int(lengths[best])


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets overlap by enough of their union."""
    return run(f"""
      SELECT a, b FROM (
        SELECT p.a, p.b, x.n + y.n AS total, size(array_intersect(x.shingles, y.shingles)) AS same
        FROM {{p}} p JOIN {{s}} x ON p.a = x.id JOIN {{s}} y ON p.b = y.id)
      WHERE 100 * same >= {PERCENT} * (total - same)""", p=pairs, s=sets)


def can_link(a: str, b: str) -> str:
    """Sets of ``n`` shingles, of which other texts hold ``held``, overlap by no more than the smaller ``held``."""
    return f"{100 + PERCENT} * least({a}.held, {b}.held) >= {PERCENT} * ({a}.n + {b}.n)"


def link_groups(sets: DataFrame) -> DataFrame:
    """``id`` and ``component`` of all linked sets."""
    listed = saved(run("SELECT id, n, need, size(shingles) AS held, shingle FROM {s} LATERAL VIEW explode(prefix) e AS shingle",
                       s=sets), "prefixes")
    links, groups = None, run("SELECT id, id AS component FROM {s} WHERE false", s=sets)
    for _ in range(HUB_ROUNDS):
        grouped = run("SELECT l.*, coalesce(g.component, l.id) AS component FROM {l} l LEFT JOIN {g} g ON l.id = g.id",
                      l=listed, g=groups)
        # Each text meets the central text of another group with which it shares most prefix entries.
        pairs = run(f"""
          WITH hubs AS (SELECT shingle, max_by(struct(id, component, n, held), struct(held / n, id)) AS hub FROM {{g}}
                        GROUP BY shingle HAVING min(component) < max(component)),
               met AS (SELECT g.id AS a, h.hub.id AS b, count(1) AS n FROM {{g}} g JOIN hubs h ON g.shingle = h.shingle
                       WHERE g.component <> h.hub.component AND {can_link("g", "h.hub")} GROUP BY g.id, h.hub.id)
          SELECT a, max_by(b, struct(n, b)) AS b FROM met GROUP BY a""", g=grouped)
        new = saved(verified(pairs, sets), "links")
        if new.isEmpty():
            break
        links = new if links is None else links.unionAll(new)
        groups = saved(connected_components(links), "groups")
    grouped = saved(run("SELECT l.*, coalesce(g.component, l.id) AS component FROM {l} l LEFT JOIN {g} g ON l.id = g.id",
                        l=listed, g=groups), "grouped-prefixes")
    # Linked texts of two groups share at least as many prefix entries as the less demanding one needs.
    near = run(f"""
      WITH entries AS (SELECT shingle, component, min(need) AS need, min(n) AS n, max(held) AS held FROM {{g}}
                       GROUP BY shingle, component)
      SELECT a.component AS a, b.component AS b FROM entries a JOIN entries b
      ON a.shingle = b.shingle AND a.component < b.component AND {can_link("a", "b")}
      GROUP BY a.component, b.component HAVING count(1) >= min(least(a.need, b.need))""", g=grouped)
    members = saved(run("SELECT DISTINCT id, component, n, held FROM {g}", g=grouped), "group-members")
    last = verified(possible_links(near, members, sets), sets)
    return connected_components(last if links is None else links.unionAll(last))


def possible_links(near: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of texts that may link two groups, for pairs of groups (``a``, ``b``).

    The texts of the smaller group are each compared with what most of the larger group's members hold in common.
    A member shares no more with such a text than this common set does, and what it holds beyond the set.  So one
    comparison decides about all members of a size, but for those that hold something more of the text."""
    enough, whole = 100 + PERCENT, PERCENT
    sides = saved(run("""
      WITH sizes AS (SELECT component, count(1) AS size FROM {m} GROUP BY component)
      SELECT IF(x.size <= y.size, a, b) AS small, IF(x.size <= y.size, b, a) AS large, greatest(x.size, y.size) AS size
      FROM {n} JOIN sizes x ON a = x.component JOIN sizes y ON b = y.component""", n=near, m=members), "near-groups")
    held = saved(run("""
      SELECT m.component, m.id, m.n, explode(s.shingles) AS shingle, g.size
      FROM (SELECT DISTINCT large, size FROM {g} WHERE size > 1) g JOIN {m} m ON g.large = m.component JOIN {s} s ON m.id = s.id""",
                     g=sides, m=members, s=sets), "shingles-of-groups")
    common = saved(run("SELECT component, shingle FROM {h} GROUP BY component, shingle HAVING 2 * count(1) > any_value(size)", h=held),
                   "common-shingles")
    asked = saved(run("""
      SELECT x.id, x.n, g.large AS component, s.shingles, size(array_intersect(s.shingles, c.shingles)) AS same
      FROM {g} g JOIN {m} x ON g.small = x.component JOIN {s} s ON x.id = s.id
      JOIN (SELECT component, collect_list(shingle) AS shingles FROM {c} GROUP BY component) c ON g.large = c.component
      WHERE g.size > 1""", g=sides, m=members, s=sets, c=common), "texts-and-groups")
    return run(f"""
      WITH sizes AS (SELECT DISTINCT component, n FROM {{m}}),
           fitting AS (SELECT a.id, a.component, z.n FROM {{a}} a JOIN sizes z
                       ON a.component = z.component AND {enough} * a.same >= {whole} * (a.n + z.n)),
           more AS (SELECT h.component, h.id, h.n, h.shingle FROM {{h}} h LEFT ANTI JOIN {{c}} c
                    ON h.component = c.component AND h.shingle = c.shingle),
           texts AS (SELECT id, n, component, same, explode(shingles) AS shingle FROM {{a}})
      SELECT x.id AS a, y.id AS b FROM {{g}} g JOIN {{m}} x ON g.small = x.component
      JOIN {{m}} y ON g.large = y.component AND {can_link("x", "y")} WHERE g.size = 1
      UNION
      SELECT f.id, m.id FROM fitting f JOIN {{m}} m ON f.component = m.component AND f.n = m.n
      UNION
      SELECT t.id, m.id FROM texts t JOIN more m ON t.component = m.component AND t.shingle = m.shingle
      GROUP BY t.id, m.id HAVING {enough} * (any_value(t.same) + count(1)) >= {whole} * (any_value(t.n) + any_value(m.n))""",
               a=asked, c=common, g=sides, h=held, m=members)


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest key that the row reaches by links.

    Words are compared with A to Z in lower case.  Texts without words, and NULL, link with nothing.
    Rows with equal texts are linked.  A row with a NULL key takes part, but gives its group no name; a
    group of such rows alone has a NULL ``component_id``.  Input columns with these names are replaced.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = run(f"SELECT *, unhex(md5({q(text)})) AS _text_key FROM {{d}}",
                d=without(df, ["n_shingles", "component_id", "_text_key"]))
    texts = run(f"SELECT _text_key AS text_key, {q(text)} AS text FROM {{d}} WHERE {q(text)} IS NOT NULL", d=keyed)
    found = saved(possible_texts(texts, parts), "possible-texts")
    possible = run("""SELECT t.text_key, any_value(t.text) AS text FROM {t} t JOIN {f} f ON t.text_key = f.text_key
                      WHERE f.possible GROUP BY t.text_key""", t=texts, f=found)
    sets = saved(rare_first(possible), "near-duplicate-sets")
    groups = saved(run("SELECT s.text_key, g.component FROM {g} g JOIN {s} s ON g.id = s.id",
                       g=link_groups(sets), s=sets.select("id", "text_key")), "text-groups")
    # The smallest key of each text, then of each group of texts.
    texts_named = run(f"SELECT _text_key AS text_key, min({q(key)}) AS name FROM {{d}} WHERE {q(text)} IS NOT NULL GROUP BY 1",
                      d=keyed)
    named = run("""
      WITH t AS (SELECT f.text_key, f.n, n.name, g.component FROM {f} f JOIN {n} n ON f.text_key = n.text_key
                 LEFT JOIN {g} g ON f.text_key = g.text_key),
           c AS (SELECT component, min(name) AS name FROM t WHERE component IS NOT NULL GROUP BY component)
      SELECT t.text_key, t.n, coalesce(c.name, t.name) AS name FROM t LEFT JOIN c ON t.component = c.component""",
                f=found, n=texts_named, g=groups)
    columns = ", ".join(f"d.{q(c)}" for c in keyed.columns if c != "_text_key")
    return run(f"""SELECT {columns}, coalesce(n.n, 0) AS n_shingles,
                          CASE WHEN n.n > 0 THEN n.name ELSE d.{q(key)} END AS component_id
                   FROM {{d}} d LEFT JOIN {{n}} n ON d._text_key = n.text_key""", d=keyed, n=saved(named, "named-texts"))
