"""Where personal data may be: strict base rules, loose generators, and features of a candidate.

Patterns use possessive repeats and look-behinds where that changes no match, so that a long run
of letters or digits costs linear time and no stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from txnrisk.llm.arrays import bind
from txnrisk.llm.spans import find_matches, span

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban")

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
# Deliberately permissive patterns that favour recall. Matches of different kinds may overlap.
_CANDIDATE_PATTERNS = {
    "email": rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
    "ip": r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}(?![\w:])",
    "card": r"(?<!\d)\d(?:[ .-]?\d){12,18}(?!\d)",
    "phone": r"(?<![\w+])\+?\(?\d(?:[ ()./-]{0,2}\d){6,14}(?!\d)",
    "ssn": r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
}

# Context keywords that often precede each kind of PII, in English, German, French and Spanish.
_CONTEXT_PATTERNS = {
    "email": "mail|write|contact|reach|courriel|correo",
    "ip": r"\bip|address|adresse|host|client|login",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|móvil|fax|cell|handy",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|konto|compte|cuenta|transfer",
}
# Boolean features: patterns matched against a candidate's value and the text before and after it.
_FEATURE_PATTERNS = {
    "value": (
        r"^[+(0]",
        r"^\+?\(?\d{3}\D{1,2}\d{3}\D\d{4}$",
        r"^\d{3}\D\d{2}\D\d{4}$",
        r"^(?:(?:19|20)\d\d[./-]\d\d[./-]\d\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)",
        r"^[1-9]\d{0,2}(?:[ .]\d{3})++$",
        r"^\d{1,3}(?:\.\d{1,3}){3}",
        "::",
        r"(?i)[@\[(]| dot ",
        r"(?i)[ .\])][a-z]{2,4}$",
    ),
    "before": (
        r"(?i)order|invoice|isbn|version|serial|tracking|\bref|build|timestamp|\bsku|[$€£#] ?$",
        r"(?:[\w/=]|\d[ .:-])\z",
    ),
    "after": (
        r"(?i)^ ?(?:€|(?:usd|eur|km|kg|bytes|ms|views)\b)",
        r"^(?:[\w/@]|[ .:-]\d)",
    ),
}


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    luhn_values = transform(split(reverse(digits), ""), to_luhn_value)
    return aggregate(luhn_values, lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)
    if kind == "card":
        return when(
            length(_extract_digits(value)).between(16, 19),
            _passes_luhn(_extract_digits(value)),
        )
    if kind == "phone":
        return length(_extract_digits(value)).between(8, 15)
    return lit(True)


def _prefilter_text(text: Column, pattern: str) -> Column:
    """Return ``text`` if it contains ``pattern``, else an empty string to skip the full search."""
    return when(text.rlike(pattern), text).otherwise("")


def find_base_spans(text: Column) -> Column:
    """Find email addresses, IPv4 addresses, valid card numbers and international phone numbers."""

    def find_spans(kind: str, text_with_digits: Column) -> Column:
        search_text = (
            _prefilter_text(text, "@") if kind == "email" else text_with_digits
        )
        matches = find_matches(search_text, _BASE_PATTERNS[kind])
        valid_matches = F.filter(matches, lambda match: _is_valid(kind, match["value"]))
        return transform(valid_matches, lambda match: span(kind, match))

    return bind(
        _prefilter_text(text, "[0-9]"),
        lambda text_with_digits: concat(
            *(find_spans(kind, text_with_digits) for kind in BASE_KINDS)
        ),
    )


def _extract_features(candidate: Column) -> Column:
    match = candidate["match"]
    value = match["value"]
    features = (
        *(candidate["kind"] == kind for kind in KINDS),
        candidate["cued"],
        length(value),
        length(_extract_digits(value)),
        length(regexp_extract(value, r"\d+", 0)),
        *(regexp_count(value, lit(pattern)) for pattern in (r"\d+", r"\.", ":")),
        coalesce(_passes_luhn(_extract_digits(value)), lit(False)),
        *(
            match[field].rlike(pattern)
            for field, patterns in _FEATURE_PATTERNS.items()
            for pattern in patterns
        ),
    )
    return array(*(feature.cast("double") for feature in features))


def candidates(text: Column) -> Column:
    """Return all PII candidates, each with ``kind``, ``start``, ``end`` and a ``features`` array."""

    def find_candidates(kind: str, text_with_digits: Column) -> Column:
        return transform(
            find_matches(
                text if kind == "email" else text_with_digits, _CANDIDATE_PATTERNS[kind]
            ),
            lambda match: struct(
                lit(kind).alias("kind"),
                match.alias("match"),
                match["before"].rlike(f"(?iu){_CONTEXT_PATTERNS[kind]}").alias("cued"),
            ),
        )

    all_candidates = bind(
        _prefilter_text(text, "[0-9]"),
        lambda text_with_digits: concat(
            *(find_candidates(kind, text_with_digits) for kind in KINDS)
        ),
    )
    return transform(
        all_candidates,
        lambda candidate: struct(
            candidate["kind"].alias("kind"),
            candidate["match"]["start"].alias("start"),
            candidate["match"]["end"].alias("end"),
            _extract_features(candidate).alias("features"),
        ),
    )
