"""Test PII detection and masking. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

from lapsewatch.llm import queries
from lapsewatch.llm.pii import RECOGNIZERS, find_pii, mask_pii
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import collect_sorted_tuples


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    weighted = [
        digit * (i % 2 + 1) for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return (
        13 <= len(weighted) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts: list[str], **options) -> list[list]:
    detections = find_pii(documents(spark, list(enumerate(texts))), **options)
    return [
        spans for _, spans in sorted(detections.select("doc_id", "spans").collect())
    ]


def test_spans_match_reference_on_random_text(spark):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "(",
        "\n",
        "é🙂",
        "0",
        "00",
        "1.2",
        "255",
    ]
    fragments += [
        "256",
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (555) 010-0000",
        "9.0.00.000",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1_500)
    ]
    spans_by_doc = collect_pii_spans(spark, texts, recognizers=RECOGNIZERS[:4])
    assert [[span[:3] for span in spans] for spans in spans_by_doc] == [
        *map(plain_spans, texts)
    ]
    assert (
        min(Counter(span.kind for spans in spans_by_doc for span in spans).values())
        > 100
    )


def test_query_matches_reference(tiny, sample_rows):
    result = {
        row.doc_id: row
        for row in queries.personal_data(tiny.spark, tiny.folder).collect()
    }
    for doc_id, text in sample_rows:
        spans = plain_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert result[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert result[doc_id].spans.startswith(serialized)


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "x 4111 1111 1111 1111": [("card", 0.8)],
        "x 4111 1111 1111 1112": [],
        "VISA: 4111111111111111": [("card", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
        "to GB82 WEST 1234 5698 7654 32.": [("iban", 0.9)],
        "to GB83 WEST 1234 5698 7654 32.": [],
        "to BE68 5390 0754 7034 BIC follows": [("iban", 0.9)],
        "to ES9121000418450200051332 200 EUR": [("iban", 0.9)],
        "to BE69 5390 0754 7034 BIC follows": [],
        "call (212) 555-0100": [("local_phone", 0.65)],
        "recall (212) 555-0100": [],
        f"call {'x' * 40} (212) 555-0100": [],
        "123-45-6789 is my SSN": [("ssn", 0.75)],
        "666-45-6789 is my SSN": [],
        "password=0123456789abcdef": [("credential", 0.65)],
        "commit 0123456789abcdef": [],
    }
    scores = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, list(cases))
    ]
    assert dict(zip(cases, scores)) == cases


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "🙂 a@b.co\ufeff and é 10.0.0.1": "🙂 [EMAIL]\ufeff and é [IP]",
        "a@10.0.0.1.org, +4222222222222!": "[EMAIL], [PHONE]!",
        "a@b.co " * 20_000: "[EMAIL] " * 20_000,
        "1" * 100_000 + "@" + "a" * 100_000: "1" * 100_000 + "@" + "a" * 100_000,
        "a@" + "b." * 50_000: "[EMAIL].",
    }
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(cases)])
    masked = mask_pii(docs)
    assert masked.dtypes == docs.dtypes
    expected = [*EDGE_CASE_ROWS, *enumerate(cases.values())]
    assert Counter(collect_sorted_tuples(masked, "doc_id", "text")) == Counter(expected)


def test_handles_null_text_and_empty_input(spark):
    assert collect_pii_spans(spark, [None, ""]) == [[], []]
    assert mask_pii(documents(spark, [])).isEmpty()
