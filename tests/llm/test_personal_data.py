"""Tests for PII detection against Python regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from airtally.llm import queries
from airtally.llm.personal_data import BASE_RECOGNIZERS, find_personal_data, redact
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support import get_physical_plan, collect_sorted_rows, read_table_rows

CARD = "4111 1111 1111 1111"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def base_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match.group())
    ]


def detect_spans(spark, texts, **options) -> list[list]:
    result_df = find_personal_data(
        make_documents_df(spark, enumerate(texts)), **options
    )
    return [spans for _, spans in collect_sorted_rows(result_df, "doc_id", "spans")]


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(1)
    fragments = [
        *"@.-+ (1a_😀\n",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0" * 25,
        CARD,
        "+49 30 1234567",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(400)),
    ]
    actual = detect_spans(spark, texts, recognizers=BASE_RECOGNIZERS)
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(base_spans, texts)
    )
    assert {span.kind for spans in actual for span in spans} == set(PATTERNS)


def test_scans_entire_text_with_long_runs_or_many_matches(spark):
    runs = ["a" * 200_000, "1" * 200_000, "1-" * 100_000, "a@b" + ".c" * 100_000]
    *spans_per_run, email_spans = detect_spans(
        spark, [*(f"{run}, 10.0.0.1" for run in runs), "a@b.c " * 20_000]
    )
    assert [spans[-1].start for spans in spans_per_run] == [
        len(run) + 2 for run in runs
    ]
    assert [span.start for span in email_spans] == list(range(0, 120_000, 6))


def test_checksums_validate_matches_and_context_adjusts_score(spark):
    cases = {
        CARD: [("card", 0.85)],
        f"my Visa: {CARD}": [("card", 1.0)],
        f"{CARD} is the tracking code": [("card", 0.55)],
        f"visa {'far ' * 20}{CARD}": [("card", 0.85)],
        "card 4111 1111 1111 1112": [],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.85)],
        "IBAN DE89370400440532013000.": [("iban", 1.0)],
        "IBAN DE88370400440532013000.": [],
        "amex 378282246310005": [("short_card", 0.7)],
        "discard 378282246310005": [],
        "SSN 123-45-6789": [("ssn", 0.7)],
        "SSN 666-45-6789 or part 123-45-6789": [],
        "call (212) 555-0100": [("local_phone", 0.7)],
        "call +1 (212) 555-0100": [("phone", 1.0)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in detect_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_redaction_replaces_spans_and_merges_overlaps(spark):
    cases = {
        "\ufeff😀 a@b.c\ufeff, 1.2.3.4 é": "\ufeff😀 [EMAIL]\ufeff, [IP] é",
        "+10.20.30.40 50": "[PHONE]",
        "nothing": "nothing",
        None: None,
    }
    result_df = find_personal_data(make_documents_df(spark, enumerate(cases)))
    assert (
        dict(
            result_df.select(
                "text", redact(result_df["text"], result_df["spans"])
            ).collect()
        )
        == cases
    )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    docs = make_documents_df(
        spark, [(None, "a@b.c", 7, "x")] * 2, SPANS="int", kind="string"
    )
    result_df = find_personal_data(docs)
    assert (
        collect_sorted_rows(result_df, "doc_id", "kind", "spans")
        == [(None, "x", [("email", 0, 5, 0.9)])] * 2
    )
    assert find_personal_data(docs.limit(0)).isEmpty()


def test_personal_data_spans_query_matches_reference_without_python_udfs_or_shuffle(
    spark, corpus_dir
):
    expected = []
    for doc in read_table_rows(corpus_dir, "documents"):
        spans = base_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized_spans))
    result_df = queries.personal_data_spans(spark, corpus_dir)
    assert collect_sorted_rows(result_df) == expected
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
