"""PII detectors and the labelers that vote on their candidates: 1 for PII, -1 for not PII, 0 to abstain."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

# Gazetteers: common given names, street suffixes, and the local parts of shared mailboxes.
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elena|Elizabeth|Emily|Emma|"
    "Fatima|George|Hans|Ivan|James|Jane|Jean|Jennifer|John|José|Joseph|Juan|Julia|Karen|Klaus|Laura|Linda|Luis|Maria|"
    "Marie|Mary|Michael|Mohammed|Olivia|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Susan|Thomas|"
    "Ursula|William|Wolfgang|Yuki"
)
_STREET_SUFFIXES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|Terrace|Way"
)
_SHARED_MAILBOXES = (
    "admin|contact|help|info|no-?reply|postmaster|sales|support|webmaster"
)

_CAPITALISED = r"\p{Lu}\p{Ll}++"
_TITLES = "Dear|Dr|Frau|Herr|Madame|Miss|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora"
_PHONE_KEYWORDS = "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"
_REFERENCE_KEYWORDS = (
    "build|invoice|isbn|order|part|ref|release|serial|sku|tracking|version"
)


@dataclass(frozen=True)
class PatternLabeler:
    """A regex-based labeler. ``against`` takes precedence over ``favours``; if neither matches, it abstains."""

    favours: str = "(?!)"
    against: str = "(?!)"

    def on(self, text: Column) -> Column:
        return (
            when(text.rlike(self.against), -1)
            .when(text.rlike(self.favours), 1)
            .otherwise(0)
        )


def _make_context_labeler(
    positive: str, negative: str = _REFERENCE_KEYWORDS
) -> PatternLabeler:
    """Build a labeler that looks for keywords in the three words preceding a candidate."""
    return PatternLabeler(
        *(
            rf"(?iU)\b(?:{words})\b\W*+(?:\w++\W*+){{0,2}}$"
            for words in (positive, negative)
        )
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return weighted - 9 * (weighted > 9).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), to_luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


@dataclass(frozen=True)
class PiiDetector:
    """A detector for one format of a given ``kind`` of PII.

    Matches of ``pattern`` that pass ``plausible`` become candidates, and those that satisfy ``rule`` count as PII
    regardless of the votes. ``needs`` is a prefilter: every match contains at least one of its substrings. ``check`` is
    a checksum or range test. Quantifiers are possessive and anchored at the start of a character run, to avoid
    excessive backtracking and stack use on long runs.
    """

    kind: str
    pattern: str
    needs: tuple[str, ...]
    shape: PatternLabeler
    gazetteer: PatternLabeler
    context: PatternLabeler
    check: Callable[[Column], Column] | None = None
    plausible: Callable[[Column], Column] | None = None
    rule: Callable[[Column], Column] | None = None

    def votes(self, match: Column) -> list[Column]:
        value = match["value"]
        check_vote = when(self.check(value), 1).otherwise(-1) if self.check else lit(0)
        return [
            self.shape.on(value),
            check_vote,
            self.gazetteer.on(value),
            self.context.on(match["before"]),
        ]


LABELERS = ("shape", "check", "gazetteer", "context")
_DIGITS = tuple("0123456789")

DETECTORS = {
    "email": PiiDetector(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        PatternLabeler(r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$", r"\.[0-9]+$"),
        PatternLabeler(
            r"(?i)\.(?:com|de|edu|es|fr|gov|io|net|org|uk)$",
            rf"(?i)^(?:{_SHARED_MAILBOXES})@|\.(?:gif|jpg|png)$",
        ),
        _make_context_labeler("contact|correo|courriel|e-?mail|mail|write"),
        rule=lambda value: lit(True),
    ),
    "spelled email": PiiDetector(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        ("[at]", "(at)"),
        PatternLabeler(r"^[A-Za-z].*[A-Za-z]{2}$"),
        PatternLabeler(
            r"(?i)\b(?:com|de|edu|es|fr|gov|io|net|org|uk)$",
            rf"(?i)^(?:{_SHARED_MAILBOXES})\b",
        ),
        _make_context_labeler("contact|correo|courriel|e-?mail|mail|write"),
    ),
    "ip": PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _DIGITS,
        PatternLabeler(r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$", r"^(?:[0-9]\.){3}[0-9]$"),
        PatternLabeler(against=r"^(?:0|10|127|169\.254|192\.168|255)\."),
        _make_context_labeler("address|client|host|ip|login|server"),
        check=_has_valid_octets,
        rule=_has_valid_octets,
    ),
    "card": PiiDetector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _DIGITS,
        PatternLabeler(
            r"^(?:[0-9]{4}[ -]){3}[0-9]{1,4}$|^[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}$"
        ),
        PatternLabeler("^(?:2[2-7]|3[04-8]|4|5[1-5]|6[025])", "^[01789]"),
        _make_context_labeler(
            "amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa"
        ),
        check=_passes_luhn,
        plausible=_digit_count_between(13, 19),
        rule=lambda value: _digit_count_between(14, 19)(value) & _passes_luhn(value),
    ),
    "phone": PiiDetector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        ("+",),
        PatternLabeler(
            r"^\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{1,4}\)?){2,5}$", r"^\+[0-9]+\.[0-9]+$"
        ),
        PatternLabeler(r"^\+(?:1|3[1-49]|4[1-9]|5[2457]|61|7|8[126]|91)", r"^\+0"),
        _make_context_labeler(_PHONE_KEYWORDS),
        plausible=_digit_count_between(7, 15),
        rule=_digit_count_between(10, 15),
    ),
    "national phone": PiiDetector(
        "phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _DIGITS,
        PatternLabeler(r"^\(|^[0-9]{3}-[0-9]{3}-"),
        PatternLabeler(against=r"^\(?(?:[01]|8(?:00|33|44|55|66|77|88))"),
        _make_context_labeler(_PHONE_KEYWORDS),
    ),
    "social security number": PiiDetector(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _DIGITS,
        PatternLabeler("^"),
        PatternLabeler(against="^(?:000|666|9)|-00-|0000$"),
        _make_context_labeler("security|social|ssn|taxpayer"),
    ),
    "address": PiiDetector(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}+",
        _DIGITS,
        PatternLabeler(against="^0"),
        PatternLabeler(
            rf"\p{{L}} (?:{_STREET_SUFFIXES})\b",
            rf"^(?!.*\p{{L}} (?:{_STREET_SUFFIXES})\b)",
        ),
        _make_context_labeler("address|live|lives|living|moved|resides|ship"),
    ),
    "name": PiiDetector(
        "name",
        rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}].)\p{{Ll}}++(?<!\b(?:{_TITLES}))(?: {_CAPITALISED}){{1,2}}+",
        (" ",),
        PatternLabeler(against=r"^(\S++) \1\b"),
        PatternLabeler(
            rf"\b(?:{_GIVEN_NAMES}) ",
            rf"^(?!.*\b(?:{_GIVEN_NAMES}) )| (?:{_STREET_SUFFIXES})$",
        ),
        _make_context_labeler(
            f"{_TITLES}|customer|name|named|patient|signed", "fort|lake|mount|saint"
        ),
    ),
}
