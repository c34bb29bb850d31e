"""The scanners against plain searches with the patterns, on random texts; all credentials and numbers are made up."""

import random
import re
import time

import pytest

from catchment.llm import personal_data, secret_scan
from catchment.llm.spans import SpanIndex

PARTS = ["password", "Secret", "api_key", "APIKEY", "token", '"', "'", ":", "=", " ", "  ", "AKIA", "ABCDEFGH12345", "0123456789abcdef", "a.b",
         "@", "@x-y.org", ".", "-", "+", "1", "25", "255", "256", "10.0.0.1", "4111 1111 1111 1111", "(826) 555", "4081", "é", "\n", "zz", "_", "%"]


def random_texts(n=3000):
    rng = random.Random(8)
    return ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(n)]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def test_fixed_secret_patterns():
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for text in random_texts():
        expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        base, spans = secret_scan.find_secrets(text.encode(), 7.0)
        assert base == sorted(expected, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))
        assert set(base) <= set(spans)


def test_fixed_personal_patterns():
    tagger = personal_data.train_tagger(*personal_data.examples(), steps=20)
    texts = random_texts()
    for text, (base, spans) in zip(texts, personal_data.find_personal([t.encode() for t in texts], tagger)):
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                     if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                expected.append(("card", *m.span()))
        expected += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                     if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert base == expected
        assert set(base) <= set(spans)


def test_span_index_equals_a_full_search():
    rng = random.Random(2)
    for _ in range(500):
        spans = [("x", a, a + rng.randint(1, 9)) for a in rng.choices(range(40), k=rng.randint(0, 6))]
        index, start = SpanIndex(spans), rng.randrange(40)
        end = start + rng.randint(1, 9)
        assert index.touches(start, end) == any(a < end and start < b for _, a, b in spans)
        assert index.holds(start, end) == any(a <= start and end <= b for _, a, b in spans)


@pytest.mark.parametrize("text", ["Password: required field", "Login: https://example.com/signin", "secret: mountains", "token = os.environ[",
                                  "password: ${DB_PASSWORD}", "login: settings.services.mail"])
def test_prose_urls_and_code_are_no_passwords(text):
    ranks = secret_scan.RANK | {"required": 500, "mountains": 9000}
    assert secret_scan.find_secrets(text.encode(), 7.0, ranks) == ([], [])


@pytest.mark.parametrize("text,expected", [
    ("token: xK9$vQ2!m", [("password", 7, 16)]),
    ("login (password: xK9$vQ2!m).", [("password", 17, 26)]),
    ("password: abcdefghijkl$9Zq!rest", [("assign", 0, 22), ("password", 10, 31)]),
    ("password: postgres://joe:v8Lq0zT@db", [("password", 10, 35)]),
    ("secret = qjxkvbzw", [("password", 9, 17)])])
def test_whole_hard_values_are_reported(text, expected):
    assert secret_scan.find_secrets(text.encode(), 7.0)[1] == expected


def test_dictionary_from_the_corpus(spark):
    rows = [("The mountains, THE river",)] * 6 + [("password: qjxkvbzw",)] * 9 + [("river once",), (None,), ("",), ("é" * 5,)]
    ranks = secret_scan.corpus_ranks(spark.createDataFrame(rows, "text string").repartition(3))
    new = [w for w in ranks if w not in secret_scan.RANK]
    assert new == ["river", "mountains"]  # "the" is known already; rare words and passwords are left out
    assert secret_scan.corpus_ranks(spark.createDataFrame([], "text string")) == secret_scan.RANK
    tied = spark.createDataFrame([("the river mountains",)] * 6 + [("river the",)], "text string")
    assert [w for w in secret_scan.corpus_ranks(tied, most=2) if w not in secret_scan.RANK] == ["river"]


def test_numbers_of_other_kinds_are_no_personal_data():
    tagger = personal_data.train_tagger(*personal_data.examples())
    for text in ("isbn 978-3-16-148410-0 in print", "order number 1234567812345678 was sent", "invoice 2021.0317.44.1 is due"):
        assert personal_data.find_personal([text.encode()], tagger)[0][1] == [], text


def test_time_grows_with_the_length_of_dense_texts():
    tagger = personal_data.train_tagger(*personal_data.examples(), steps=20)
    contact = "mail a.b@x.example.org or ring 826-555-4081, password: xK9$vQ2!m token = abcdefghijkl\n"

    def seconds(copies):
        data = (contact * copies).encode()
        began = time.process_time()
        personal_data.find_personal([data], tagger)
        secret_scan.find_secrets(data, 7.0)
        return time.process_time() - began

    short = min(seconds(3000) for _ in range(2))
    assert min(seconds(12_000) for _ in range(2)) < 7 * short  # four times the length; comparing all pairs takes 16 times as long
