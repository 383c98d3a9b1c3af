"""Candidate span generation and feature extraction for PII detection.

All expressions are row-local. The patterns use possessive quantifiers and only match from the start
of a character run, so each takes linear time and constant stack space on any input.
"""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from levymill.llm.arrays import typed_literal, let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

# Matches that pass validation for their kind are always PII, regardless of the model's score.
BASE_PATTERNS = (
    (
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)

_AT = r"(?:@| @ | ?[\[(](?i:at)[\])] ?| (?i:at) )"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?| (?i:dot) )"
_SPELLED_AT = rf"[ \[(](?i:at)(?:[\])]| [\p{{L}}\d-]++{_DOT}[\p{{L}}\d-])"
# High-recall patterns whose matches may overlap. The model decides which to keep.
LOOSE_PATTERNS = (
    (
        "email",
        rf"(?<![\p{{L}}\d._%+-])[\p{{L}}\d._%+-]++{_AT}[\p{{L}}\d-]++(?:{_DOT}[\p{{L}}\d-]++)++",
    ),
    ("ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)"),
    (
        "card",
        r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{4,5})(?!\d)",
    ),
    ("phone", r"(?<!\d)(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"),
    ("phone", r"(?<!\d)[+(]?\d(?:[ ()./-]{0,2}+\d){6,14}(?!\d)"),
    ("ssn", r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"),
    ("iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?(?!\w)"),
)

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": "e-?mail|mail|contact|write|kontakt|courriel|correo",
    "ip": "ip|ipv6|host|client|address|adresse|dirección",
    "card": "card|visa|mastercard|amex|cc|kreditkarte|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|handy|tél|téléphone|teléfono|móvil",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|konto|compte|cuenta",
}
# Context keywords that precede non-personal numbers, such as order or serial numbers.
REFERENCE_CUES = (
    "order|invoice|tracking|serial|isbn|ean|sku|part|ref|ticket|version|build|timestamp|total"
    "|bestellung|rechnung|commande|facture|pedido|factura"
)
# Card number prefixes for Visa, Mastercard, American Express, JCB, Discover and UnionPay.
CARD_PREFIXES = "4|5[1-5]|2[2-7]|3[47]|35|6011|65|62"

_GENERATORS_SCHEMA = (
    "array<struct<number: int, kind: string, pattern: string, base: boolean>>"
)
_CONTEXT_CHARS = 32
_MAX_FEATURE_VALUE = 63


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 0, digit).otherwise(doubled)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), to_luhn_term
    )
    return (
        F.aggregate(terms, F.lit(0), lambda total, digit: total + digit.cast("int"))
        % 10
        == 0
    )


def _passes_base_check(match: Column) -> Column:
    kind = match["kind"]
    digits = _extract_digits(match["value"])
    parts = F.split(match["value"], r"\.")
    in_range = F.forall(
        parts, lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))
    )
    return (
        F.when(kind == "ip", in_range)
        .when(kind == "card", F.length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _find_matches(text: Column, generator: Column) -> Column:
    """Return one generator's matches, or null if none. Offsets come from gap and match lengths."""

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, add),
            lambda end, i: F.struct(
                generator["kind"].alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                generator["base"].alias("base"),
                generator["number"].alias("generator"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_or_null(values: Column) -> Column:
        gaps = F.split(text, generator["pattern"])
        return F.when(
            F.size(values) > 0, let(gaps, lambda parts: build_spans(values, parts))
        )

    return let(F.regexp_extract_all(text, generator["pattern"], 0), build_spans_or_null)


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans, with ``kind``, ``start`` and ``end`` (code points) and ``base``.

    Base matches that fail validation are dropped, though a loose pattern may match the same span.
    """
    generators = [
        {
            "number": index,
            "kind": kind,
            "pattern": pattern,
            "base": index < len(BASE_PATTERNS),
        }
        for index, (kind, pattern) in enumerate(BASE_PATTERNS + LOOSE_PATTERNS)
    ]

    def find_all(content: Column) -> Column:
        # A cheap prefilter lets most texts skip most of the patterns.
        has_at = content.contains("@") | content.rlike(_SPELLED_AT)
        prefilter_flags = F.array(content.rlike("[0-9]"), has_at)
        applicable = let(
            prefilter_flags,
            lambda flags: F.filter(
                typed_literal(generators, _GENERATORS_SCHEMA),
                lambda generator: flags[(generator["kind"] == "email").cast("int")],
            ),
        )
        match_arrays = F.transform(
            applicable, lambda generator: _find_matches(content, generator)
        )
        return F.flatten(F.filter(match_arrays, lambda matches: matches.isNotNull()))

    return F.filter(
        let(text, find_all), lambda match: ~match["base"] | _passes_base_check(match)
    )


def features(candidate: Column) -> Column:
    """Encode a candidate's format and context as small integers, with its ``KINDS`` index first."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    group_lengths = F.transform(
        F.split(value, "[^0-9]+"), lambda group: F.length(group)
    )
    cues = typed_literal(CUES, "map<string, string>")[candidate["kind"]]

    def is_preceded_by(words: Column) -> Column:
        return F.rlike(
            before, F.concat(F.lit(r"(?iU)\b(?:"), words, F.lit(r")\b[^\d\n]{0,16}$"))
        )

    format_features = [
        F.array_position(F.lit(list(KINDS)), candidate["kind"]) - 1,
        candidate["generator"],
        F.length(value),
        F.length(_extract_digits(value)),
        F.size(group_lengths),
        group_lengths[0],
        F.element_at(group_lengths, -1),
        F.array_max(group_lengths),
        *[
            F.regexp_count(value, F.lit(separator))
            for separator in (" ", "-", r"\.", "/", ":", r"[\[(]", "@")
        ],
        *[
            value.rlike(pattern)
            for pattern in (r"^\+", r"^\(?0", r"^(?:19|20)\d\d\D", r"\D(?:19|20)\d\d$")
        ],
        value.rlike(r"(?i)\bdot\b|::"),
        value.rlike(f"^(?:{CARD_PREFIXES})"),
        _passes_luhn(_extract_digits(value)),
    ]
    context_features = [
        is_preceded_by(cues),
        is_preceded_by(F.lit(REFERENCE_CUES)),
        before.rlike(r"(?:[\p{L}_/=]|\w[.,-])\z"),
        after.rlike(r"^(?:[\p{L}_/]|[.,:-]\d)"),
        before.rlike(r"(?:^|\d) \z"),
        after.rlike(r"^ (?:\d|\z)"),
        before.rlike(r"(?<!\p{Sc})\p{Sc} ?\z")
        | after.rlike(r"^ ?(?:€|£|(?:EUR|USD|km|kg|ms|bytes)\b)"),
    ]
    values = F.array(
        *[feature.cast("int") for feature in format_features + context_features]
    )
    return F.transform(
        values, lambda feature: F.least(feature, F.lit(_MAX_FEATURE_VALUE))
    )
