"""Candidate PII span extraction, and the regex, gazetteer and context labeling functions that vote on candidates."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PERSONAL, ABSTAIN, HARMLESS = 1, 0, -1
# Well-formed spans of a base kind are always reported. The classifier decides on all other kinds.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "tel", "ssn", "iban", "account", "secret", "address", "name")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NAME = re.compile(r"[A-Z][a-zß-ÿ]++(?= ([A-Z][a-zß-ÿ]+))")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "tel": re.compile(
        r"(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b|\b0\d{1,4}(?:[ /-]\d{2,8}){2,4}\b",
        re.ASCII,
    ),
    "ssn": re.compile(r"\b\d{3}-\d{2}-\d{4}\b", re.ASCII),
    "iban": re.compile(
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b", re.ASCII
    ),
    "account": re.compile(r"\b\d{8,19}\b", re.ASCII),
    "secret": re.compile(r"\b(?=\w{20})(?=\w*\d)(?=\w*[A-Za-z])\w{20,200}\b", re.ASCII),
    "address": re.compile(r"\b\d{1,5}(?: [A-Z][a-z]{1,20}){2,3}\b", re.ASCII),
}
_STRICT_FORMATS = {
    "email": re.compile(r"\w[\w.+-]{0,63}@[\w.-]{1,250}\.[A-Za-z]{2,12}"),
    "ip": re.compile(r"[1-9]\d{0,2}(?:\.(?:0|[1-9]\d{0,2})){3}"),
    "card": re.compile(
        r"\d{15,16}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}"
    ),
    "phone": re.compile(r"\+[1-9]\d{0,2}(?: \(\d{1,4}\))?(?:[ .-]?\d){6,12}"),
    "tel": re.compile(
        r"(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[.-]\d{4}|0[1-9](?:[ -]?\d){8,10}"
    ),
    "secret": re.compile(r"(?=.*[a-z])(?=.*[A-Z])(?:\D*\d){3}.*"),
}
_TITLE = re.compile(r"\b(?:Mr|Mrs|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? $")
_ARTICLE = re.compile(r"(?i)\b(?:an?|the) $")
# Context that directly precedes or follows a person's name, or follows the name of an organisation or place.
_INTRODUCTION = re.compile(
    r"(?i)\b(?:author|contact|dear|hello|hi|name|name is|regards|signed|sincerely)[,:]?\s+$"
)
_SPEECH_VERB = re.compile(r" (?:asked|replied|said|says|told|was born|writes|wrote)\b")
_INSTITUTION = re.compile(
    r"(?i) (?:avenue|company|factory|hospital|inc|ltd|park|road|school|street|university)\b"
)

# Gazetteers: common given names, capitalised words that are not names, street suffixes, top-level domains, and
# prefixes of card numbers, API keys and private IP addresses.
_GIVEN_NAMES = frozenset(
    """ahmed alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth emily emma
    fatima francisco hans isabel james jane javier jean jennifer jessica john jose josé joseph juan julia karen klaus
    laura linda lucas luis manuel maria marie mary michael michel mohammed nathalie olivia patricia paul peter
    philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula wei william wolfgang""".split()
)
_NAME_STOPWORDS = frozenset(
    """all and contact customer dear dr everyone frau he hello herr hi it madam mr mrs ms mx new our prof sales service
    she sir support team the they this us we world your""".split()
)
_STREET_WORDS = (
    "Avenue",
    "Ave",
    "Boulevard",
    "Court",
    "Drive",
    "Lane",
    "Place",
    "Road",
    "Rd",
    "Street",
    "St",
    "Way",
)
_TOP_LEVEL_DOMAINS = (
    ".com",
    ".de",
    ".edu",
    ".es",
    ".fr",
    ".gov",
    ".io",
    ".net",
    ".org",
    ".uk",
)
_CARD_ISSUER_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
_API_KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "hf_", "sk_live_")
_PRIVATE_IP_PREFIXES = ("0.", "10.", "127.", "192.168.", "255.")

# Context keywords that indicate each kind of PII, and keywords that indicate a non-PII value.
_PHONE_KEYWORDS = {
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
}
_PAYMENT_KEYWORDS = {
    "account",
    "bank",
    "card",
    "carte",
    "compte",
    "cuenta",
    "iban",
    "karte",
    "konto",
    "tarjeta",
    "visa",
}
_KEYWORDS_BY_KIND = {
    "email": {"contact", "correo", "courriel", "email", "mail", "write"},
    "ip": {"address", "client", "host", "ip", "login"},
    "card": _PAYMENT_KEYWORDS,
    "phone": _PHONE_KEYWORDS,
    "tel": _PHONE_KEYWORDS,
    "ssn": {"security", "social", "ssn"},
    "iban": _PAYMENT_KEYWORDS,
    "account": _PAYMENT_KEYWORDS | {"licence", "license", "passport"},
    "secret": {"apikey", "bearer", "key", "password", "secret", "token"},
    "address": {"address", "deliver", "live", "lives", "ship"},
}
_NON_PII_KEYWORDS = {
    "build",
    "checksum",
    "commit",
    "doi",
    "hash",
    "invoice",
    "isbn",
    "order",
    "release",
    "sha",
    "version",
}
_CONTEXT_CHARS, _CONTEXT_WORDS = 40, 3


class Candidate(NamedTuple):
    """A candidate PII span with its code point offsets, matched text and surrounding context."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str

    def words_before(self) -> list[str]:
        """Return the last few words before the span, lowercased."""
        return _WORD.findall(self.before.lower())[-_CONTEXT_WORDS:]

    def is_base(self) -> bool:
        """Return whether the span is reported regardless of its classifier score."""
        return self.kind == "email" or (
            self.kind in BASE_KINDS and by_check_digits(self) == PERSONAL
        )

    def is_optional(self) -> bool:
        """Return whether the classifier decides on the span. Malformed base-kind spans are only used for training."""
        return self.kind not in BASE_KINDS


def _email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets by scanning outward from each ``@``; a local-part-first regex is quadratic on long words."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor


def _lines_with_digits(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while digit := _DIGIT.search(text, end):
        line_break = text.find("\n", digit.start())
        end = len(text) if line_break < 0 else line_break
        yield text.rfind("\n", 0, digit.start()) + 1, end


def find_candidate_spans(text: str) -> list[Candidate]:
    """Extract candidate spans with high recall. Base-kind candidates are the leftmost non-overlapping matches per kind.

    Pairs of capitalised words are very common, so they become name candidates only if a labeler votes ``PERSONAL``.
    """
    spans = [("email", *span) for span in _email_spans(text)]
    spans += [("name", match.start(), match.end(1)) for match in _NAME.finditer(text)]
    for line_bounds in _lines_with_digits(text):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            spans += [
                (kind, *match.span()) for match in pattern.finditer(text, *line_bounds)
            ]
    window = _CONTEXT_CHARS
    candidates = (
        Candidate(
            kind,
            start,
            end,
            text[start:end],
            text[max(0, start - window) : start],
            text[end : end + window],
        )
        for kind, start, end in spans
    )
    return [
        span
        for span in candidates
        if span.kind != "name" or PERSONAL in (labeler(span) for labeler in LABELERS)
    ]


def _vote_personal_or_harmless(is_personal: object) -> int:
    return PERSONAL if is_personal else HARMLESS


def _vote_personal_or_abstain(is_personal: object) -> int:
    return PERSONAL if is_personal else ABSTAIN


def _passes_luhn(digits: list[str]) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def by_format(span: Candidate) -> int:
    """Regex labeler: vote on whether the span matches the standard format for its kind."""
    if span.kind == "name":
        return (
            HARMLESS
            if _ARTICLE.search(span.before)
            else _vote_personal_or_abstain(_TITLE.search(span.before))
        )
    if span.kind not in _STRICT_FORMATS:
        return ABSTAIN
    format_match = _STRICT_FORMATS[span.kind].fullmatch(span.value)
    return (
        _vote_personal_or_abstain(format_match)
        if span.kind == "secret"
        else _vote_personal_or_harmless(format_match)
    )


def by_check_digits(span: Candidate) -> int:
    """Regex labeler: validate the digit count, value ranges and checksum required for the span's kind."""
    digits = _DIGIT.findall(span.value)
    match span.kind:
        case "ip":
            return _vote_personal_or_harmless(
                all(
                    int(octet.lstrip("0")[:4] or 0) <= 255
                    for octet in span.value.split(".")
                )
            )
        case "card":
            return _vote_personal_or_harmless(
                12 <= len(digits) <= 19 and _passes_luhn(digits)
            )
        case "phone":
            return _vote_personal_or_harmless(9 <= len(digits) <= 15)
        case "ssn":
            area, group, serial = map(int, span.value.split("-"))
            return _vote_personal_or_harmless(
                0 < area < 900 and area != 666 and group and serial
            )
        case "iban":
            iban = span.value.replace(" ", "")
            return _vote_personal_or_harmless(
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            )
        case "account" if len(digits) >= 12:
            return _vote_personal_or_harmless(_passes_luhn(digits))
    return ABSTAIN


def by_gazetteer(span: Candidate) -> int:
    """Gazetteer labeler: look up the span's prefix or suffix. Abstain on unlisted names, as no list is exhaustive."""
    match span.kind:
        case "name":
            words = span.value.lower().split()
            return (
                HARMLESS
                if _NAME_STOPWORDS.intersection(words)
                else _vote_personal_or_abstain(words[0] in _GIVEN_NAMES)
            )
        case "address":
            return _vote_personal_or_harmless(span.value.split()[-1] in _STREET_WORDS)
        case "card":
            return _vote_personal_or_harmless(
                len(span.value) >= 12 and span.value.startswith(_CARD_ISSUER_PREFIXES)
            )
        case "ip":
            return _vote_personal_or_harmless(
                not span.value.startswith(_PRIVATE_IP_PREFIXES)
            )
        case "email":
            return _vote_personal_or_abstain(
                span.value.lower().endswith(_TOP_LEVEL_DOMAINS)
            )
        case "secret":
            return _vote_personal_or_abstain(span.value.startswith(_API_KEY_PREFIXES))
    return ABSTAIN


def by_cue(span: Candidate) -> int:
    """Context labeler: look for a nearby keyword that indicates the span's kind. Bare account numbers require one."""
    if span.kind == "name":
        return _vote_personal_or_abstain(
            _INTRODUCTION.search(span.before) or _SPEECH_VERB.match(span.after)
        )
    matched_keywords = _KEYWORDS_BY_KIND[span.kind].intersection(span.words_before())
    return (
        _vote_personal_or_harmless(matched_keywords)
        if span.kind == "account"
        else _vote_personal_or_abstain(matched_keywords)
    )


def by_other_use(span: Candidate) -> int:
    """Context labeler: vote ``HARMLESS`` if the context indicates a non-PII value or the span is part of a word."""
    if span.kind == "name" and _INSTITUTION.match(span.after):
        return HARMLESS
    inside_word = span.before[-1:].isalnum() or span.after[:1].isalnum()
    return (
        HARMLESS
        if inside_word or _NON_PII_KEYWORDS.intersection(span.words_before())
        else ABSTAIN
    )


LABELERS = (by_format, by_check_digits, by_gazetteer, by_cue, by_other_use)
