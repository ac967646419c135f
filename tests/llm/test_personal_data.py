import hashlib
import random
import re

from swipelake.llm import queries
from swipelake.llm.personal_data import detect_pii, redact_pii
from tests.llm import corpora

# Every address, number and password in this file is synthetic or a published test value.
CONTEXTUAL_PII_CASES = {
    "write to Jo.Doe [at] example [dot] org now": (
        "masked_email",
        "Jo.Doe [at] example [dot] org",
    ),
    "or jo(at)example.org.": ("masked_email", "jo(at)example.org"),
    "Tel.: (020) 7946 0000, weekdays": ("local_phone", "(020) 7946 0000"),
    "see sftp://jo:secret@host/file": ("login", "jo:secret"),
    "at 12b Old Mill Lane, Sometown": ("street_address", "12b Old Mill Lane"),
    "İ IBAN GB82 WEST 1234 5698 7654 32 is ours": (
        "iban",
        "GB82 WEST 1234 5698 7654 32",
    ),
    "Account no. 0012-3456.": ("account", "0012-3456"),
    "social security number: 123-45-6789": ("ssn", "123-45-6789"),
}
NON_PII_TEXTS = [
    "the hotel 20250101 booking",
    "IBAN GB00 WEST 1234 5698 7654 32",
    "she walked 3 miles down the road",
    "on account of 12 delays, see https://example.org/@team",
    "SSN 000-12-3456 @home 1.2.3 + 4",
]


def is_luhn_valid(digits):
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def reference_spans(text):
    """Return the expected email, IP, card and phone spans using full-text regex scans."""

    def digits(value):
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(digits(v)) <= 19 and is_luhn_valid(digits(v)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans(spark, texts):
    docs_df = corpora.with_conflicting_columns(
        corpora.documents_from_texts(spark, texts)
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in detected_spans]
        for text, detected_spans in docs_df.select("text", detect_pii("text")).collect()
    ]


def test_anchor_based_detection_matches_full_text_scan(spark, tmp_path):
    fragments = [
        *"@@..+- ()%_aZé😀İ\n019",
        "255",
        "256",
        "007",
        "1.2",
        "a.b",
        "4111 1111",
        "11111111",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(8_000)
    ] + corpora.EDGE_CASE_TEXTS
    data_dir = corpora.write_folder(
        tmp_path, documents=corpora.as_table([*enumerate(texts)] * 2)
    )
    rows = queries.personal_data_spans(spark, data_dir).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        expected_spans = ",".join(reference_spans(texts[row.doc_id]))
        assert row.spans == expected_spans, texts[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            map(expected_spans.count, ("email", "ip", "card", "phone"))
        )
    assert all(sum(row[column] for row in rows) > 0 for column in range(1, 5))


def test_detects_contextual_pii_without_false_positives(spark):
    assert spans(spark, list(CONTEXTUAL_PII_CASES)) == [
        [span] for span in CONTEXTUAL_PII_CASES.values()
    ]
    assert spans(spark, NON_PII_TEXTS) == [[]] * len(NON_PII_TEXTS)


def test_detection_runs_in_linear_time_on_repeated_anchors(spark):
    pathological_texts = [
        anchor * 200_000 for anchor in ("1", "a@", "+1", "http://", "tel ", " road")
    ]
    assert spans(spark, [*pathological_texts, "9" * 200_000 + ".1.1.1"]) == [[]] * 7


def test_redaction_replaces_overlapping_spans_with_one_placeholder(spark):
    texts = ["😀 jo@10.0.0.1 or +1 (555) 555-0100.", "nothing", "", None]
    redacted_rows = (
        corpora.documents_from_texts(spark, texts).select(redact_pii("text")).collect()
    )
    assert [row[0] for row in redacted_rows] == [
        "😀 <EMAIL> or <PHONE>.",
        "nothing",
        "",
        None,
    ]
