"""Candidate PII span extraction, and the labeling functions (labelers) that vote on the candidates.

A labeler returns +1 (PII), -1 (not PII) or 0 (abstain). Individual labelers may be noisy.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret", "name")
CONTEXT_CHARACTERS = 40

# A match that passes validation for its kind is always PII, regardless of the labeler votes.
BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A pattern that fails at the start of a run of these characters fails throughout it, so skip the retries.
START_BOUNDARY_PATTERNS = {"email": r"(?<![A-Za-z0-9._%+-])", "ip": r"(?<![0-9])"}

# Looser patterns, as (kind, triggers, regex). Each runs only on texts that contain one of its triggers.
DIGITS = "0123456789"
LOOSE_PATTERNS = (
    (
        "email",
        ("at]", "at)"),
        r"\b([\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]+)+)",
    ),
    ("ip", ":", r"\b((?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4})\b"),
    (
        "phone",
        DIGITS,
        r"(?<![\w.+-])((?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])(?:[0-9]{2,4}[ .-]){1,3}[0-9]{2,4})\b",
    ),
    ("iban", DIGITS, r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ("national_id", DIGITS, r"\b([0-9]{3}-[0-9]{2}-[0-9]{4})\b"),
    (
        "secret",
        DIGITS,
        r"\b(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])([A-Za-z0-9_]{20,200})\b",
    ),
    ("name", " ", r"(?=[A-Z])\b(?=([A-Z][a-zà-ÿ]{1,20} [A-Z][a-zà-ÿ]{1,30})\b)"),
)

# The standard format of each kind, and formats that are usually false positives.
STRICT_PATTERNS = {
    "email": r"[A-Za-z].*(?:\.|dot[\])] ?)[A-Za-z]{2,12}",
    "ip": r"[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}|.*:.*",
    "card": r"[0-9]{4}(?:[ -]?[0-9]{4}){3}|[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5}",
    "phone": r"\+.*|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"
    r"|0[0-9](?:[ .][0-9]{2}){4}",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}",
    "national_id": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "secret": r"(?i:[0-9a-f]{32,})|(?=.*[a-z])(?=.*[A-Z]).{32,}|[A-Z0-9]{20}",
}
FALSE_POSITIVE_PATTERNS = {
    "email": r".*\.(?:png|jpg|gif|svg|js|css)",
    "ip": r"[0-9](?:\.[0-9]){3}",
    "card": r"([0-9])(?:[ -]?\1)+",
    "phone": r"(?:19|20)[0-9]{2}(?:[ .-][0-9]{2}){2}.*|[0-9]{1,3}(?:\.[0-9]{1,3}){2,3}|[0-9]+(?: 000)+",
    "secret": r".*[a-z]{12}.*",
    "name": r"(?:The|This|That|And|But|For|From|With|Dear|Hello|Mr|Mrs|Ms|Dr"
    r"|Der|Die|Das|Le|La|Les|El|Los) .*",
}

# Gazetteers: known prefixes for each kind (issuers, calling codes, countries, key types), and words
# in a value that indicate PII (mail providers, given names) or non-PII (roles, places, organisations).
PII_PREFIXES = {
    "card": "34 35 37 4 51 52 53 54 55 6011 62 65",
    "phone": "+1 +31 +32 +33 +34 +39 +41 +43 +44 +49 +52 +55 +61 +7 +81 +86 +91",
    "iban": "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE",
    "secret": "AIza AKIA gho_ ghp_ github_pat_ sk_live_",
}
NON_PII_PREFIXES = {
    "ip": "0. 10. 127. 192.168. 255.",
    "phone": "800 (800) 888 (888) 0800",
}
PII_WORDS = {
    "email": "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo",
    "name": """ahmed alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elena
        elizabeth emily emma fatima hans isabel james javier jean jennifer john josé juan julia jürgen klaus
        laura linda luis manuel maria marie mary michael michel mohammed nathalie olga patricia paul peter
        pierre priya richard robert sabine sarah sophie stefan susan thomas ursula wei william wolfgang""",
}
NON_PII_WORDS = {
    "email": "admin info noreply postmaster sales support webmaster",
    "name": "avenue bank city company foundation general inc license new public states street university",
}

# Context words before a span that indicate its PII kind, and words that indicate a non-PII number or code.
PII_CONTEXT_CUES = {
    "email": "contact correo courriel email mail reach write",
    "ip": "address client connected host ip login",
    "card": "amex card carte karte mastercard paid tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone",
    "iban": "account compte cuenta iban konto transfer",
    "national_id": "security social ssn taxpayer",
    "secret": "bearer key password secret token",
    "name": "dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed sincerely",
}
NON_PII_CONTEXT_CUES = (
    "build checksum commit hash invoice isbn md order release serial sha sku version"
)


class Span(NamedTuple):
    """A text span with its code point offsets and the context immediately before and after it."""

    kind: str
    start: int
    end: int
    is_base: bool
    value: str
    before: str
    after: str


def find_candidate_spans(text: str) -> list[Span]:
    """Return valid base matches, invalid base matches of plausible length, and loose pattern matches."""
    candidates = {}
    for kind, triggers, pattern in LOOSE_PATTERNS:
        if any(trigger in text for trigger in triggers):
            candidates |= {
                (kind, *match.span(1)): False for match in re.finditer(pattern, text)
            }
    for kind in BASE_KINDS:
        if any(trigger in text for trigger in ("@" if kind == "email" else DIGITS)):
            checked = (
                (match, _passes_validation(kind, match[0]))
                for match in _iter_base_matches(kind, text)
            )
            candidates |= {
                (kind, *match.span()): valid
                for match, valid in checked
                if valid or 12 <= len(match[0]) <= 24
            }
    return [
        Span(
            kind,
            start,
            end,
            is_base,
            text[start:end],
            text[max(start - CONTEXT_CHARACTERS, 0) : start],
            text[end : end + CONTEXT_CHARACTERS],
        )
        for (kind, start, end), is_base in candidates.items()
    ]


def extract_words(text: str) -> list[str]:
    """Tokenize the text into lower-cased runs of letters."""
    return re.findall(r"[^\W\d_]+", text.lower())


def vote_on_form(span: Span) -> int:
    """Vote on whether the value matches a standard format or a known false-positive format."""
    if re.fullmatch(FALSE_POSITIVE_PATTERNS.get(span.kind, ""), span.value):
        return -1
    return int(bool(re.fullmatch(STRICT_PATTERNS.get(span.kind, ""), span.value)))


def vote_on_check(span: Span) -> int:
    """Vote on whether the value passes its checksum, range or digit count validation."""
    if span.kind not in ("ip", "card", "phone", "iban") or ":" in span.value:
        return 0
    # A phone number's length can only be negative evidence, so abstain when it is valid.
    return (
        int(span.kind != "phone") if _passes_validation(span.kind, span.value) else -1
    )


def vote_on_gazetteer(span: Span) -> int:
    """Vote on whether the value has a known prefix or contains a known word."""
    words = set(extract_words(span.value))
    for vote, prefixes, known_words in (
        (-1, NON_PII_PREFIXES, NON_PII_WORDS),
        (1, PII_PREFIXES, PII_WORDS),
    ):
        has_prefix = span.value.startswith(tuple(prefixes.get(span.kind, "").split()))
        if has_prefix or words.intersection(known_words.get(span.kind, "").split()):
            return vote
    return 0


def vote_on_cue(span: Span) -> int:
    """Vote according to the nearest context cue among the four preceding words."""
    for word in reversed(extract_words(span.before)[-4:]):
        if word in PII_CONTEXT_CUES[span.kind].split():
            return 1
        if word in NON_PII_CONTEXT_CUES.split():
            return -1
    return 0


def vote_on_edges(span: Span) -> int:
    """Vote against a span that is embedded in a longer word, number, path or currency amount."""
    is_embedded = re.search(r"(?:[\w/$€£]|[0-9][.,])\Z", span.before) or re.match(
        r"\w|[.,][0-9]", span.after
    )
    return -1 if is_embedded else 0


LABELERS = (vote_on_form, vote_on_check, vote_on_gazetteer, vote_on_cue, vote_on_edges)


def apply_labelers(span: Span) -> list[int]:
    """Return each labeler's vote on the span."""
    return [labeler(span) for labeler in LABELERS]


def _iter_base_matches(kind: str, text: str) -> Iterator[re.Match]:
    """Yield the same matches as `re.finditer`, but in linear time."""
    pattern = re.compile(BASE_PATTERNS[kind])
    boundary_pattern = re.compile(
        START_BOUNDARY_PATTERNS.get(kind, "") + BASE_PATTERNS[kind]
    )
    position = 0
    while match := pattern.match(text, position) or boundary_pattern.search(
        text, position
    ):
        yield match
        position = match.end()


def _passes_validation(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char in DIGITS]
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "iban":
        chars = value.replace(" ", "")
        return (
            int("".join(str(int(char, 36)) for char in chars[4:] + chars[:4])) % 97 == 1
        )
    return True
