"""Secrets and personal data against plain regular expressions. All credentials and contacts are made up for the tests."""

from __future__ import annotations

import random
import re

from tribo.llm import disclosure, secret_scan

SECRETS = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|passwd|secret|token|TOKEN|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}
PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET_PARTS = ["password", "TOKEN", "api_key", "secret", ":", " = ", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é", "😀", "\n", " ", "xyz"]
PERSONAL_PARTS = ["a", "@", ".", "b.c", "1", "12", "255.", "4111111111111111", "+", "+49 ", " ", "-", "(3)", "\n", "é", "300."]


def mix(parts: list[str], n: int, longest: int) -> list[str]:
    draw = random.Random(n)
    return ["".join(draw.choices(parts, k=draw.randrange(longest))) for _ in range(n)]


def test_known_secrets_equal_the_plain_patterns(spark):
    texts = [None, "", *mix(SECRET_PARTS, 1500, 25), "secret=0123456789abcdef " * 3000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ends int")
    rows = secret_scan.scan(docs, [0.0] * len(secret_scan.ALPHABET) ** 2).collect()
    for row, text in zip(sorted(rows), texts):
        for kind, (pattern, least) in SECRETS.items():
            want = [m.span() for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
            assert [(s.start, s.end) for s in row[kind]] == want, (kind, text)
    assert secret_scan.scan(docs.limit(0), secret_scan.train(docs.limit(0))).count() == 0


def test_models_find_random_strings_and_leave_identifiers(spark):
    draw = random.Random(1)
    key = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    words = ["internal", "customer", "position", "document", "average", "sensor", "reading", "machine"]
    rows = [(i, f"{'_'.join(draw.choices(words, k=3))} secret={key(40)} {' '.join(draw.choices(words, k=30))}") for i in range(200)]
    ratios = secret_scan.train(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = ["use Zk3Qp9XvB7nLw2TgH5yRc8MdUq here", "customer_position_document_average", "=" * 40, "internal" * 6]
    found = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratios).orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in r.random] for r in found] == [[(4, 30)], [], [], []]


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def checksum(text: str) -> bool:
    return sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits(text)))) % 10 == 0


def test_personal_data_equals_the_plain_patterns():
    holds = {
        "email": lambda s: True,
        "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 13 <= len(digits(s)) <= 19 and checksum(s),
        "phone": lambda s: 9 <= len(digits(s)) <= 15,
    }
    for text in ["", *mix(PERSONAL_PARTS, 20000, 12)]:
        want = [(kind, *m.span()) for kind, pattern in PERSONAL.items() for m in re.finditer(pattern, text) if holds[kind](m[0])]
        assert disclosure.personal_data(text) == want, text


def test_terms_that_reveal_a_person_are_masked(spark):
    other, colour = "alpha beta gamma delta zeta theta".split(), "red green blue white".split()
    rows = [(i, f"{other[i % 6]} {colour[i % 4]} ask Quillfeather at jo@ex.org today") for i in range(12)]
    rows += [(100 + i, f"{other[i % 6]} {colour[i % 4]} ask about it today at noon") for i in range(60)]
    rows += [(200, None), (None, ""), (201, "only 4111 1111 1111 1111 here")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, terms int")
    texts = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert texts[0] == "alpha red ask  at [EMAIL] today"
    assert all(texts[100 + i] == rows[12 + i][1] for i in range(60))
    assert texts[200] is None and texts[None] == "" and texts[201] == "only [CARD] here"
    assert disclosure.sanitise(docs).columns == docs.columns
    assert disclosure.sanitise(docs.limit(0)).count() == disclosure.find_personal_data(docs.limit(0)).count() == 0
    found = {r.doc_id: r for r in disclosure.find_personal_data(docs).collect()}
    assert found[0].based == ["email:30:39"] and found[0].revealing == ["term:14:26"]


def people(n: int) -> list[str]:
    """Texts of which the first n name a person beside an address."""
    other, colour = "alpha beta gamma delta zeta theta".split(), "red green blue white".split()
    texts = [f"{other[i % 6]} {colour[i % 4]} ask Quillfeather at jo@ex.org today" for i in range(n)]
    return texts + [f"{other[i % 6]} {colour[i % 4]} ask about it today at noon, number {'x' * i}" for i in range(60)]


def masked(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in disclosure.sanitise(docs).orderBy("doc_id").collect()]


def test_revealing_terms_are_masked_in_the_whole_text(spark):
    far = "\n\n" + "about it at noon " * 10
    texts = [f"ask Quillfeather at jo@ex.org today{far}Quillfeather", f"Quillfeather{far}\njo@ex.org", f"Quillfeather{far}"]
    found = masked(spark, [*texts, *people(12)])
    assert found[:3] == [f"ask [TERM] at [EMAIL] today{far}[TERM]", f"[TERM]{far}\n[EMAIL]", texts[2]]


def test_a_name_above_the_address_is_masked(spark):
    texts = people(12)
    signed = [t.replace(" at jo@", "\njo@") for t in texts]
    assert not any("Quillfeather" in t for t in masked(spark, signed))


def test_copies_do_not_change_what_is_masked(spark):
    texts = people(12)
    once = masked(spark, texts)
    assert not any("Quillfeather" in t for t in once)
    assert masked(spark, texts[:12] * 4 + texts[12:]) == once[:12] * 4 + once[12:]


def test_a_name_in_a_passage_that_many_texts_share_is_masked(spark):
    around = "about it at noon " * 5
    shared = [f"{'y' * i} {around} ask Quillfeather at jo@ex.org today {around}" for i in range(40)]
    found = masked(spark, [*shared, *people(3)])
    assert not any("Quillfeather" in t for t in found)
