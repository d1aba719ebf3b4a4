"""Candidate PII span extraction and the weak labelers that vote on the candidates.

Four *base* kinds are detected by strict patterns and validation checks, and are always treated as PII. Looser patterns
generate additional candidates. Each labeler checks one signal and votes 1 (PII), -1 (not PII) or 0 (abstain). All
patterns run in time linear in the text length.
"""

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from typing import NamedTuple
from zlib import crc32

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret", "name", "address")

_CONTEXT_CHARACTERS = 40

# Number of distinct span shapes, and number of hash buckets for the context feature (the word preceding the span).
N_SHAPES, N_CONTEXTS = 1 << 6, 1 << 14

# Gazetteers: common given names, family names and street words, and prefixes of card numbers and access keys.
_GIVEN_NAMES = frozenset("""
    Ahmed Alice Ana Andrea Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth
    Emily Emma Fatima Francisco Hans James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen
    Klaus Laura Linda Louis Lucía Lukas Manuel Maria María Marie Mark Mary Michael Michel Mohamed Monika Nathalie
    Nicolas Patricia Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula
    Wei William Wolfgang
    """.split())
_FAMILY_NAMES = frozenset("""
    Anderson Becker Bernard Brown Chen Davis Doe Dubois Durand Fernández Fischer Garcia García González Hoffmann
    Jackson Johnson Jones Khan Kim Lee Lefebvre Leroy Li López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen
    Patel Pérez Petit Rodríguez Sánchez Schmidt Schneider Schulz Singh Smith Taylor Wagner Wang Weber Williams Wilson
    Zhang
    """.split())
_STREET_WORDS = frozenset(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way".split()
)
_INSTITUTION_WORDS = frozenset(
    "Airport Bank College Company Foundation Hospital Inc Institute License Ltd Museum Public School University".split()
)
_TITLES = "Dear Dr Frau Herr Mme Mr Mrs Ms Prof Sr Sra".split()
_GENERIC_ADDRESSEES = frozenset(
    "All Colleague Colleagues Customer Friend Friends Madam Reader Sir Sirs Team".split()
)
_CARD_ISSUER_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
_SECRET_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_TOP_LEVEL_DOMAINS = ("com", "de", "edu", "es", "fr", "gov", "net", "org", "uk")

# English words that often start a sentence before a name, and qualifiers that indicate a colour, object or place name.
_SENTENCE_OPENERS = frozenset("""
    Add After Also An And As Ask At Before But By Call Contact For From Hello Hi If In Later Meet On Our Please See
    Since So Tell Thank Thanks That The Then This To Today Use Visit When While With Yesterday
    """.split())
_QUALIFIERS = frozenset(
    "Cape Dark Deep East Fort Golden Great Lake Light Mount New North Old Pale Port Saint San Santa South West".split()
)

# Context keywords that precede each PII kind in English, German, French and Spanish, and keywords for non-PII numbers.
_CUES = {
    kind: re.compile(
        rf"(?<!\w)(?:{keywords})(?![^\W_])[^\n]{{0,{max_gap}}}\Z", re.IGNORECASE
    )
    for kind, keywords, max_gap in (
        ("email", "e-?mail|mail|contact|write|courriel|correo", 20),
        ("ip", "ip|host|server|address|client", 20),
        ("card", "card|visa|mastercard|amex|kreditkarte|carte|tarjeta", 20),
        ("phone", "phone|tel|call|mobile|fax|telefon|téléphone|teléfono", 20),
        ("national_id", "ssn|social security|taxpayer", 20),
        ("iban", "iban|account|konto|compte|cuenta", 20),
        (
            "secret",
            r"\w{0,20}(?:password|passwd|secret|token|api[_-]?key|access[_-]?key)|bearer|passwort",
            5,
        ),
        (
            "name",
            "mr|mrs|ms|dr|prof|herr|frau|mme|sr|sra|dear|name is|name|signed|regards",
            2,
        ),
        ("address", "address|lives at|live at|ship to|resides at", 12),
    )
}
_NON_PII_NUMBER_CUE = re.compile(
    r"(?<!\w)(?:version|isbn|order|invoice|serial|sku|part|commit|checksum|sha\d*|md5)(?!\w)[^\n]{0,8}\Z",
    re.IGNORECASE,
)
_BENIGN_SECRET_CUE = re.compile(
    r"(?<!\w)(?:a|her|his|my|one|our|the|their) (?:secret|token): \Z", re.IGNORECASE
)

_DIGIT = re.compile("[0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidate patterns that only apply to texts containing a digit. If a pattern has a capture group, group 1 is the span.
_NUMERIC_PATTERNS = (
    (
        "phone",
        re.compile(
            r"[(0-9](?<![\w+.-].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}(?![\w-])"
        ),
    ),
    (
        "national_id",
        re.compile(r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
    ),
    (
        "iban",
        re.compile(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
        ),
    ),
    (
        "address",
        re.compile(r"[0-9](?<![\w.,-].)[0-9]{0,4}(?: [A-Z][a-z]{1,20}){2,4}(?!\w)"),
    ),
)
_LONG_TOKEN = re.compile(r"[A-Za-z0-9_-](?<![\w-].)[A-Za-z0-9_-]{19,}+")
_ASSIGNED_VALUE = re.compile(r"""[=:](?<=[\w "'].) ?["']?([^\s"',;]{6,}+)""")
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.-])[\w.-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}+)++"
)
# Exclude cue words from name spans so that they remain in the context seen by the context labeler.
_NOT_CUE_WORD = "".join(
    rf"(?<!\b{word})" for word in (*_TITLES, "Name", "Regards", "Signed")
)
_NAME_WORD = rf"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]{{1,20}}+{_NOT_CUE_WORD}"
_NAME = re.compile(rf"{_NAME_WORD}(?: {_NAME_WORD}){{1,2}}(?!\w)")
_TITLED_NAME = re.compile(
    rf"(?:{'|'.join(_TITLES)})\.? ({_NAME_WORD})(?!\w| {_NAME_WORD}(?!\w))"
)

# The most common formats for each kind.
_STANDARD_FORMATS = {
    "email": re.compile(r".+(?:@|[\[(]at[\])]).+"),
    "phone": re.compile(
        r"\+.+|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"
    ),
    "national_id": re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "card": re.compile(r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "iban": re.compile(r"\w{4}(?: \w{4})+(?: \w{1,3})?|\w{15,34}"),
    "secret": re.compile(r"[A-Z0-9]{20}|[0-9a-f]{32,64}|[a-z]{2,5}[_-][\w-]{20,}"),
}


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    is_base: bool = False


def sort_spans(spans) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def find_candidate_spans(text: str) -> list[Span]:
    """Return the base spans, plus any loose-pattern candidates that do not overlap a base span."""
    has_digit = _DIGIT.search(text) is not None
    base_spans = list(_find_base_spans(text, has_digit))
    patterns = [
        ("name", _TITLED_NAME),
        ("secret", _LONG_TOKEN),
        *(_NUMERIC_PATTERNS if has_digit else ()),
    ]
    if "=" in text or ":" in text:
        patterns.append(("secret", _ASSIGNED_VALUE))
    if "[at]" in text or "(at)" in text:
        patterns.append(("email", _OBFUSCATED_EMAIL))
    candidates = {
        Span(kind, *match.span(pattern.groups))
        for kind, pattern in patterns
        for match in pattern.finditer(text)
    }
    candidates.update(_find_full_names(text))
    if base_spans and candidates:
        base_mask = bytearray(len(text))
        for span in base_spans:
            base_mask[span.start : span.end] = b"\1" * (span.end - span.start)
        candidates = [
            span for span in candidates if base_mask.find(1, span.start, span.end) < 0
        ]
    return sort_spans([*base_spans, *candidates])


def extract_span_features(text: str, span: Span) -> tuple[tuple[int, ...], int, int]:
    """Return a span's labeler votes, shape and context. Shape and context are only used by the final classifier."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS]
    votes = tuple(int(labeler(span, value, before, after)) for labeler in LABELERS)
    is_line_start = before[-1:] in ("", "\n")
    is_assigned = before[-1:] in ('"', "'", "=")
    shape_flags = (
        len(value) > 16,
        " " in value,
        value.isdigit(),
        value.isalpha(),
        is_line_start,
        is_assigned,
    )
    shape = sum(flag << bit for bit, flag in enumerate(shape_flags))
    prev_word = "".join(_LETTERS.findall(before)[-1:]).lower()
    return votes, shape, crc32(prev_word.encode()) % N_CONTEXTS


def _find_base_spans(text: str, has_digit: bool) -> Iterator[Span]:
    # Match emails backwards from the @, because a forward scan is quadratic on long words that contain no @.
    end = 0
    for match in _EMAIL_DOMAIN.finditer(text):
        start = end + len(text[end : match.start()].rstrip(_EMAIL_LOCAL))
        if start < match.start():
            end = match.end()
            yield Span("email", start, end, True)
    if has_digit:
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            yield from (
                Span(kind, *match.span(), True)
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _find_full_names(text: str) -> Iterator[Span]:
    """Yield spans of two or three consecutive capitalised words, skipping a leading sentence opener."""
    position = 0
    while match := _NAME.search(text, position):
        first_word = match[0].partition(" ")[0]
        if first_word in _SENTENCE_OPENERS:
            position = match.start() + len(first_word)
        else:
            position = match.end()
            yield Span("name", *match.span())


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in _DIGIT.findall(value)]


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_high_entropy(value: str) -> bool:
    entropy = -sum(
        n / len(value) * log2(n / len(value)) for n in Counter(value).values()
    )
    return entropy >= 2.5 and not value.isdigit() and _DIGIT.search(value) is not None


def _label_standard_format(span: Span, value: str, before: str, after: str) -> int:
    return (
        span.kind in _STANDARD_FORMATS
        and _STANDARD_FORMATS[span.kind].fullmatch(value) is not None
    )


def _label_validity(span: Span, value: str, before: str, after: str) -> int:
    """Vote for or against a span based on checksum and range validation."""
    if span.is_base:
        return 1
    if span.kind == "iban":
        return 1 if _is_iban(value) else -1
    if span.kind == "phone":
        return (
            1
            if 10 <= len(_extract_digits(value)) <= 11
            else 0 if 7 <= len(_extract_digits(value)) <= 13 else -1
        )
    if span.kind == "national_id":
        return (
            -1 if value.startswith(("000", "666", "9")) or value.endswith("0000") else 1
        )
    return span.kind == "secret" and _is_high_entropy(value)


def _label_known_prefix(span: Span, value: str, before: str, after: str) -> int:
    if span.kind == "name":
        return value.split()[0] in _GIVEN_NAMES
    if span.kind == "address":
        return not _STREET_WORDS.isdisjoint(value.split()[2:])
    return value.startswith(
        {"card": _CARD_ISSUER_PREFIXES, "secret": _SECRET_KEY_PREFIXES}.get(
            span.kind, ()
        )
    )


def _label_known_suffix(span: Span, value: str, before: str, after: str) -> int:
    if span.kind == "name":
        return value.split()[-1] in _FAMILY_NAMES
    if span.kind == "address":
        return value.split()[-1] in _STREET_WORDS
    return span.kind == "email" and value.lower().endswith(_TOP_LEVEL_DOMAINS)


def _label_non_person(span: Span, value: str, before: str, after: str) -> int:
    """Vote against name candidates that are institutions, places, generic addressees or repeated words."""
    words = value.split()
    is_org_or_place = (
        not _INSTITUTION_WORDS.isdisjoint([*words, *after.split()[:1]])
        or words[-1] in _STREET_WORDS
    )
    return -(
        span.kind == "name"
        and (
            is_org_or_place
            or value in _GENERIC_ADDRESSEES
            or len(set(words)) < len(words)
        )
    )


def _label_context_cue(span: Span, value: str, before: str, after: str) -> int:
    return _CUES[span.kind].search(before) is not None


def _label_non_pii_cue(span: Span, value: str, before: str, after: str) -> int:
    return -(
        span.kind not in ("name", "email")
        and _NON_PII_NUMBER_CUE.search(before) is not None
    )


def _label_bare_token(span: Span, value: str, before: str, after: str) -> int:
    """Vote against secrets with no known key prefix or context cue, which are more likely hashes, URLs or IDs."""
    return -(
        span.kind == "secret"
        and not (
            value.startswith(_SECRET_KEY_PREFIXES)
            or _label_context_cue(span, value, before, after)
        )
    )


def _label_common_usage(span: Span, value: str, before: str, after: str) -> int:
    """Vote against colour and place names, and against ordinary words that follow "the secret:" in prose."""
    if span.kind == "name":
        return -(
            value.split()[0] in _QUALIFIERS
            and not _label_context_cue(span, value, before, after)
        )
    is_prose = value.isalpha() and value[1:].islower() and after[:1] in (" ", ",")
    return -(
        span.kind == "secret"
        and is_prose
        and _BENIGN_SECRET_CUE.search(before) is not None
    )


# Pattern-based, gazetteer-based and context-based labelers.
LABELERS = (
    _label_standard_format,
    _label_validity,
    _label_known_prefix,
    _label_known_suffix,
    _label_non_person,
    _label_context_cue,
    _label_non_pii_cue,
    _label_bare_token,
    _label_common_usage,
)

# Prior accuracy of each labeler's positive votes, before fitting on a corpus. Many numbers pass range checks by
# chance, whereas context cues rarely produce false positives.
PRIOR_ACCURACIES = tuple(
    {_label_validity: 0.45, _label_context_cue: 0.95}.get(labeler, 0.85)
    for labeler in LABELERS
)
