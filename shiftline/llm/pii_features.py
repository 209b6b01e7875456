"""Extract format and context features for candidate PII spans."""

import ipaddress
import re

from shiftline.llm.pii_patterns import KINDS, Span, is_octet, passes_luhn

# Keywords that typically precede each kind of PII, or a non-PII number, in English, German, French
# and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail write contact kontakt courriel correo".split(),
    "ip": "ip ipv4 ipv6 host server client address adresse serveur servidor".split(),
    "card": "card visa mastercard amex credit debit kreditkarte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax whatsapp telefon téléphone teléfono móvil".split(),
    "harmless": """order invoice isbn version build serial tracking ref id total price page
                   timestamp bestellung rechnung commande facture pedido factura""".split(),
}
COMMON_TLDS = "com org net edu gov info io co uk de fr es it nl ch eu".split()

_CONTEXT_CHARS = 32
_KEYWORD_PATTERNS = {
    kind: re.compile(rf"\b(?:{'|'.join(words)})\b")
    for kind, words in CONTEXT_KEYWORDS.items()
}
# Prefixes and lengths of Visa, Mastercard, American Express, Diners, JCB and Discover cards.
_ISSUER = re.compile(
    r"4\d{15}|(?:5[1-5]|2[2-7]|35|6[0245])\d{14}|3[47]\d{13}|3[068]\d{12}"
)
_DATE = re.compile(
    r"\b(?:(?:19|20)\d\d([-./])\d\d?\1\d\d?|\d\d?([-./])\d\d?\2(?:19|20)\d\d)\b"
)
_YEAR = re.compile(r"\b(?:1[5-9]|20)\d\d\b")
_DOTTED_QUAD = re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])")
_GROUP = re.compile(r"[0-9]+")
_LAST_LABEL = re.compile(r"\w+\Z")


def span_features(text: str, span: Span) -> list[float]:
    """Return the feature vector used to classify ``span``."""
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + _CONTEXT_CHARS].lower()
    return [
        *(span.kind == kind for kind in KINDS),
        *_format_features(text[span.start : span.end]),
        *_boundary_features(left_context[::-1]),
        *_boundary_features(right_context),
        *(_keyword_distance(left_context, kind) for kind in (span.kind, "harmless")),
    ]


def _format_features(value: str) -> list[float]:
    groups = _GROUP.findall(value) or [""]
    digits = "".join(groups)
    lengths = list(map(len, groups))
    tld_match = _LAST_LABEL.search(value)
    return [
        len(value),
        len(digits),
        len(groups),
        *(lengths[i % len(lengths)] for i in (0, 1, -2, -1)),
        min(lengths),
        max(lengths),
        *map(value.count, " -./:(+@["),
        value.count("(") - value.count(")"),
        "0123456789+(".find(value[0]),
        passes_luhn(digits),
        bool(_ISSUER.fullmatch(digits)),
        all(map(is_octet, groups)),
        ":" in value and _is_ipv6(value),
        bool(_DOTTED_QUAD.search(value)),
        bool(_DATE.search(value)),
        len(_YEAR.findall(value)) / len(groups),
        " at " in value.lower(),
        "dot" in value.lower(),
        bool(tld_match) and tld_match[0].lower() in COMMON_TLDS,
    ]


def _boundary_features(context: str) -> list[float]:
    """Return features of the letters, symbols and digits adjacent to a span.

    ``context`` must start at the span boundary, so pass the left context reversed.
    """
    stripped = context.lstrip(" ().-/:")
    digits = _GROUP.match(stripped)
    return [
        context[:1].isalnum(),
        context[:1] in tuple("#$€£%=_-/"),
        digits.end() if digits else 0,
        bool(digits) and " " not in context[: len(context) - len(stripped)],
        bool(digits) and stripped[digits.end() : digits.end() + 1] in tuple(".-"),
        bool(digits) and stripped[digits.end() : digits.end() + 1] in tuple("+("),
    ]


def _keyword_distance(left_context: str, kind: str) -> int:
    ends = [match.end() for match in _KEYWORD_PATTERNS[kind].finditer(left_context)]
    return len(left_context) - ends[-1] if ends else 2 * _CONTEXT_CHARS


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False
