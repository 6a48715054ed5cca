"""Tests for PII detection and masking. All addresses, numbers and names are synthetic."""

import math
import random
import re

import pytest

from shardmill.llm.sanitising import PII_PATTERNS, sanitise
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sorted_rows

CARD = "4000 0000-0000 0002"
FRAGMENTS = [
    CARD,
    "a@b.example",
    "10.0.0.255",
    "1.2.3.256",
    "+1 (555) 010-9999",
    "+123",
    "007",
    *"@.-_+ 1aé😀\n",
]
TEXTS = {
    1: "write to Quillon at q@mail.example today, since Quillon reads it",
    2: "today Quillon has q@mail.example or Rarely 77",
    3: "Rarely 77 write q@mail.example at it",
    4: "Rarely 77 has it",
    5: f"😀 call +{CARD[:13]} or pay {CARD}.",
    6: "x" * 300_000
    + " "
    + "1" * 300_000
    + " "
    + "1 " * 100_000
    + "a@"
    + "b." * 100_000
    + "example",
    7: "é" * 3_000 + " 10.0.0.1 " + "ü" * 2_000 + " 10.0.0.2",
    8: "+1 10.20.30.40",
}


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (i % 2 + 1), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text):
    patterns = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def generated():
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(1_500)]
    texts += ["write to it at noon today, since it has or reads"] * 50
    return [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, text, "a") for doc_id, text in enumerate(texts, 100)),
    ]


@pytest.fixture(scope="module")
def rows(spark, generated):
    return sanitise(
        documents(
            spark,
            [*generated, *((doc_id, text, "a") for doc_id, text in TEXTS.items())],
        )
    ).collect()


@pytest.fixture(scope="module")
def by_id(rows):
    return {row.doc_id: row for row in rows}


def test_pii_spans_match_reference_regexes(generated, rows):
    generated_results = [row for row in rows if row.doc_id not in TEXTS]
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind in PII_PATTERNS])
        for row in generated_results
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, reference_spans(text)) for doc_id, text, _ in generated
    )
    assert {kind for _, spans in actual for kind, _, _ in spans} == set(PII_PATTERNS)


def test_terms_are_removed_or_generalised_by_disclosure_risk(by_id):
    assert by_id[1].sanitised == "write to  at [email] today, since  reads it"
    assert by_id[2].sanitised == "today  has [email] or [name] [number]"
    expected = [
        ("email", 18, 32),
        ("generalised", 36, 42),
        ("generalised", 43, 45),
        ("removed", 6, 13),
    ]
    assert list(map(tuple, by_id[2].spans)) == expected


def test_documents_without_pii_are_not_sanitised(by_id):
    assert all(
        (by_id[doc_id].spans, by_id[doc_id].sanitised) == ([], None)
        for doc_id in (4, -5, -4, 2**40)
    )


def test_masking_handles_multibyte_text_long_text_and_overlapping_spans(by_id):
    assert by_id[5].sanitised == "😀 call [phone] or pay [card]."
    assert by_id[6].sanitised == TEXTS[6][:800_002] + "[email]"
    assert by_id[7].sanitised == "é" * 3_000 + " [ip] " + "ü" * 2_000 + " [ip]"
    assert (by_id[8].sanitised, [span.kind for span in by_id[8].spans]) == (
        "[phone]",
        ["ip", "phone"],
    )


def test_masks_only_the_entity_when_it_occurs_in_every_document(spark):
    rows = sanitise(documents(spark, [(1, "ask a@b.example", "a")] * 2)).collect()
    assert [row.sanitised for row in rows] == ["ask [email]"] * 2


def sanitised_texts(spark, texts, **settings):
    docs = documents(spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)])
    return [
        row.sanitised for row in sanitise(docs, **settings).orderBy("doc_id").collect()
    ]


def test_disclosing_term_is_removed_regardless_of_distance_to_entity(spark):
    body = "and so on " * 200
    texts = [f"Quillon {body}q@mail.example", f"q@mail.example {body}Quillon"]
    texts += ["Vexley v@mail.example"] * 2 + [f"Vexley {body}v@mail.example"] * 8
    expected = [
        f" {body}[email]",
        f"[email] {body}",
        *[" [email]"] * 2,
        *[f" {body}[email]"] * 8,
    ]
    assert sanitised_texts(spark, texts + [body] * 50) == expected + [None] * 50


@pytest.mark.parametrize("generalise_at", [0.55, 0.9])
def test_masked_terms_match_brute_force_cooccurrence_reference(spark, generalise_at):
    rng, texts = random.Random(2), []
    for _ in range(300):
        hosts = rng.sample(range(25), rng.choice([0, 0, 1, 2]))
        words = [f"w{int(rng.paretovariate(0.4))}" for _ in range(30)]
        words += [
            f"n{host}"
            for host in range(25)
            if rng.random() < (0.8 if host in hosts else 0.003)
        ]
        words += [f"10.0.{net}.{host}" for host in hosts for net in range(1 + host % 3)]
        texts.append(" ".join(rng.sample(words, len(words))))
    postings = {}
    for doc_id, text in enumerate(texts):
        for word in text.split():
            postings.setdefault(word, set()).add(doc_id)

    def compute_disclosure(entity, term):
        prior = len(postings[entity]) / len(texts)
        cooccurrences = len(postings[entity] & postings[term])
        return (
            math.log(cooccurrences / len(postings[term]) / prior) / -math.log(prior)
            if cooccurrences >= 2
            else 0
        )

    def mask_word(word, entities):
        max_score = max(compute_disclosure(entity, word) for entity in entities)
        return (
            "[ip]"
            if word in entities
            else (
                ""
                if max_score >= 0.99
                else "[word]" if max_score >= generalise_at else word
            )
        )

    def sanitise_words(words):
        entities = [word for word in words if "." in word]
        return (
            " ".join(mask_word(word, entities) for word in words) if entities else None
        )

    expected = [sanitise_words(text.split()) for text in texts]
    assert any("[word]" in text for text in expected if text)
    assert sanitised_texts(spark, texts, generalise_at=generalise_at) == expected


def test_removes_all_names_from_long_duplicated_contact_list(spark):
    contacts = " ".join(f"Name{i} u{i}@mail.example" for i in range(5_000))
    assert sanitised_texts(spark, [contacts, contacts, "other"]) == [
        " ".join([" [email]"] * 5_000)
    ] * 2 + [None]
