"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords such as
"IBAN". A small parser then expands each anchor to the full value and validates it. Matches are
leftmost and non-overlapping within a PII type, and substrings of an invalid match are not retried.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from swipelake.llm.batches import batched_udf, readable

# PII types identifiable by format alone. The others require a keyword or a URL scheme.
BASIC_PII_TYPES = ("email", "ip", "card", "phone")

_DIGITS = string.digits
_EMAIL_LOCAL_CHARS = string.ascii_lowercase + _DIGITS + "._%+-"
# Text allowed between a keyword and its value, as in "account no.: 123456".
_LABEL_PATTERN = r"\b\.? ?(?:number|no\b\.?|is\b)?[ :=#]{0,4}"
_STREET_SUFFIXES = (
    "street",
    "avenue",
    "road",
    "lane",
    "boulevard",
    "drive",
    "st.",
    "ave.",
    "rd.",
)
_ADDRESS_PREFIX = re.compile(r"(?<![a-z0-9.])[0-9]{1,5}[a-z]?(?: [a-z?]{2,20}){1,3}\Z")
_MAX_ADDRESS_PREFIX_LENGTH = 70

MatchSpan = tuple[int, int] | None
# Arguments: lowercased text, anchor start, anchor end, and end of this type's previous match.
Parser = Callable[[str, int, int, int], MatchSpan]


def _around_anchor_parser(left_chars: str, right_pattern: str) -> Parser:
    """Build a parser for a run of `left_chars` (if given), then `right_pattern` at the anchor."""
    pattern = re.compile(right_pattern)

    def parse(text: str, anchor: int, _: int, floor: int) -> MatchSpan:
        match, start = pattern.match(text, anchor), anchor
        while match and start > floor and text[start - 1] in left_chars:
            start -= 1
        return (
            (start, match.end())
            if match and (start < anchor or not left_chars)
            else None
        )

    return parse


def _after_anchor_parser(value: str, label: str = _LABEL_PATTERN) -> Parser:
    """Build a parser that matches the `value` pattern after a whole-word anchor."""
    pattern = re.compile(f"{label}({value})(?![a-z0-9])")

    def parse(text: str, start: int, end: int, _: int) -> MatchSpan:
        match = not text[max(start - 1, 0) : start].isalnum() and pattern.match(
            text, end
        )
        return match.span(1) if match else None

    return parse


def _parse_street_address(text: str, start: int, end: int, floor: int) -> MatchSpan:
    prefix = _ADDRESS_PREFIX.search(
        text, max(floor, start - _MAX_ADDRESS_PREFIX_LENGTH), start
    )
    return (
        (prefix.start(), end) if prefix and not text[end : end + 1].isalnum() else None
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = (part.lstrip("0") for part in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    code = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1


def _is_street(value: str) -> bool:
    return all(word[0].isupper() for word in value.split(" ")[1:])


class _PiiType(NamedTuple):
    anchors: Iterable[str]
    parse: Parser
    is_valid: Callable[[str], bool] = bool


_PII_TYPES = {
    "email": _PiiType(
        ["@"],
        _around_anchor_parser(_EMAIL_LOCAL_CHARS, r"@[a-z0-9-]++(?:\.[a-z0-9-]++)++"),
    ),
    "ip": _PiiType(
        [f".{digit}" for digit in _DIGITS],
        _around_anchor_parser(_DIGITS, r"(?:\.[0-9]++){3}"),
        _is_ip,
    ),
    "card": _PiiType(
        _DIGITS, _around_anchor_parser("", r"[0-9](?:[ -]?[0-9])++"), _is_card
    ),
    "phone": _PiiType(
        ["+"], _around_anchor_parser("", r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone
    ),
    "masked_email": _PiiType(
        ["[at]", "(at)", " [at]", " (at)"],
        _around_anchor_parser(
            _EMAIL_LOCAL_CHARS,
            r" ?[\[(]at[\])] ?[a-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]+)+",
        ),
    ),
    "local_phone": _PiiType(
        ["tel", "telephone", "phone", "mobile", "fax"],
        _after_anchor_parser(r"\(?[0-9][ ().0-9-]{5,24}[0-9]"),
        _is_phone,
    ),
    "login": _PiiType(
        [
            f"{scheme}://"
            for scheme in ("http", "https", "ftp", "sftp", "ssh", "imap", "smtp")
        ],
        _after_anchor_parser(r"[^\s/@?#]++(?=@)", label=""),
    ),
    "street_address": _PiiType(
        [f" {suffix}" for suffix in _STREET_SUFFIXES], _parse_street_address, _is_street
    ),
    "iban": _PiiType(
        ["iban"],
        _after_anchor_parser(
            r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]{4}){2,7}(?: ?[a-z0-9]{1,3})?(?<=[0-9])"
        ),
        _is_iban,
    ),
    "account": _PiiType(
        ["account", "acct", "a/c"], _after_anchor_parser(r"[0-9](?:[ -]?[0-9]){5,19}")
    ),
    "ssn": _PiiType(
        ["ssn", "social security"],
        _after_anchor_parser(
            r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}"
        ),
    ),
}


def detect_pii(text: Column | str) -> Column:
    """Return the PII spans in the full text as an array of `kind`, `start` and exclusive `end`.

    Offsets are zero-based and count code points. `BASIC_PII_TYPES` come first, each sorted by
    `start`; spans of different types may overlap. Null or empty text yields an empty array.
    """
    schema = "array<struct<kind string, start int, end int>>"
    return batched_udf(_PiiScanner().spans, schema)(readable(text))


def redact_pii(text: Column | str) -> Column:
    """Replace each PII span in `text` with a placeholder such as `<EMAIL>`.

    Overlapping spans share one placeholder. Null text stays null.
    """
    return when(
        isnotnull(text), batched_udf(_PiiScanner().redact, "string")(readable(text))
    )


class _PiiScanner:
    def __init__(self):
        types_by_anchor = defaultdict(list)
        for name, pii_type in _PII_TYPES.items():
            for anchor in pii_type.anchors:
                types_by_anchor[anchor].append(name)
        self._anchors = ahocorasick.Automaton()
        for anchor, names in types_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), names))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        # Preserve offsets: `str.lower` does not guarantee one character per code point.
        lowercased = text.encode("ascii", "replace").lower().decode()
        spans_by_type = {name: [] for name in _PII_TYPES}
        last_ends = dict.fromkeys(_PII_TYPES, 0)
        for last_index, (length, names) in self._anchors.iter(lowercased):
            start = last_index + 1 - length
            end = last_index + 1
            for name in names:
                pii_type = _PII_TYPES[name]
                floor = last_ends[name]
                if start >= floor and (
                    match_span := pii_type.parse(lowercased, start, end, floor)
                ):
                    last_ends[name] = match_span[1]
                    if pii_type.is_valid(text[slice(*match_span)]):
                        spans_by_type[name].append((name, *match_span))
        return [span for spans in spans_by_type.values() for span in spans]

    def redact(self, text: str) -> str:
        parts, offset = [], 0
        for type_name, start, end in sorted(self.spans(text), key=lambda span: span[1]):
            if start >= offset:
                parts += [text[offset:start], f"<{type_name.upper()}>"]
            offset = max(offset, end)
        return "".join([*parts, text[offset:]])
