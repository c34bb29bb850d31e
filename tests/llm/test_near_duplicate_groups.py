"""A large group of near copies beside texts that resemble it without linking to any."""

from __future__ import annotations

import random

from catchment.llm import near_duplicates
from tests.llm import brute


def test_large_group_beside_resembling_texts(spark):
    rng = random.Random(11)
    base = [f"w{i}" for i in range(90)]

    def changed(words, times):
        words = list(words)
        for i in rng.sample(range(len(words)), times):
            words[i] = f"x{rng.randrange(40)}"
        return words

    texts = [" ".join(changed(base, 1)) for _ in range(70)]
    texts += [" ".join(changed(base, k)) for k in (2, 3, 4, 5) for _ in range(15)]
    texts += [" ".join(base[:k] + [f"y{i}" for i in range(90 - k)]) for k in range(55, 85, 3)]
    texts += [" ".join(base[:70]), " ".join(base + base[:20]), " ".join(base)]
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = near_duplicates.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    want = brute.near_duplicate_groups(list(range(len(texts))), texts)
    assert sorted(map(tuple, got)) == want
    assert 5 < len({row[2] for row in want}) < len(texts) - 70
