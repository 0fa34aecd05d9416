"""Regex recognizers for candidate PII spans, and the labelers that vote on each candidate.

A :class:`PiiRecognizer` combines a pattern with three labelers: a format validator, a gazetteer
lookup, and a check of the preceding context. Each votes 1 (PII), -1 (not PII) or 0 (abstain).

Patterns use possessive quantifiers and only start at the earliest position where a match could
begin. They find the same matches as their naive equivalents, in linear time and without recursion,
even in a million-character word.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

Test = Callable[[Column], Column]

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "iban", "ssn", "address", "name")
LABELERS = ("form", "gazetteer", "context")

# Gazetteers, written as regex alternations.
EMAIL_TLDS = "com|org|net|edu|gov|info|io|de|es|fr|in|uk"
CARD_ISSUERS = "2[2-7]|3[457]|4|5[1-5]|6[025]"
CALLING_CODES = "1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-8]"
IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
KEY_PREFIXES = "AKIA|ASIA|AIza|ghp_|gho_|sk_live_|xoxb-|xoxp-"
SECRET_NAMES = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key"
STREET_TYPES = "Street|Avenue|Road|Boulevard|Lane|Drive|Court|Square"
GIVEN_NAMES = (
    "Alice|Amit|Anna|Carlos|Carmen|Daniel|David|Elizabeth|Emily|Emma|Fatima|Hans|James|Jane|Jean|"
    "Jennifer|John|José|Juan|Julia|Klaus|Laura|Linda|Maria|Marie|Mary|Michael|Mohammed|Olivia|"
    "Paul|Peter|Pierre|Priya|Rahul|Richard|Robert|Sarah|Sophie|Susan|Thomas|William"
)
TITLES = r"Mr\.|Mrs\.|Ms\.|Mx\.|Dr\.|Prof\.|Herr|Frau|Mme|Sr\.|Sra\."
# Context words indicating that the following number or name is not PII.
NON_PII_CUES = (
    "version|release|build|section|chapter|isbn|order|invoice|serial|tracking|sku"
)


@dataclass(frozen=True)
class PiiRecognizer:
    """A regex pattern and its labelers for detecting one kind of PII.

    ``hint`` is a cheap prefilter regex that matches whenever ``pattern`` does. ``form`` validates
    the format of a match. The gazetteer labeler votes for matches of ``known`` and against matches
    of ``placeholder``. The context labeler votes for a match preceded by one of ``cues``. A match
    that fails a ``checksum`` is never reported, and a ``base`` match is reported if and only if its
    format is valid.
    """

    kind: str
    pattern: str
    hint: str
    form: Test
    known: str
    cues: str
    placeholder: str = r"^\z"
    checksum: bool = False
    base: bool = False

    def votes(self, match: Column, left_context: Column) -> list[Column]:
        """Return the votes of the ``LABELERS`` on a match, given the text that precedes it."""

        def is_preceded_by(cues: str) -> Column:
            return left_context.rlike(
                rf"(?i)(?<!\p{{L}})(?:{cues})(?: \p{{L}}+){{0,2}}\P{{L}}{{0,4}}\z"
            )

        return [
            when(self.form(match), 1).otherwise(-1),
            when(match.rlike(self.placeholder), -1)
            .when(match.rlike(self.known), 1)
            .otherwise(0),
            when(is_preceded_by(self.cues), 1)
            .when(is_preceded_by(NON_PII_CUES), -1)
            .otherwise(0),
        ]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _make_digit_count_validator(min_digits: int, max_digits: int) -> Test:
    return lambda match: length(_extract_digits(match)).between(min_digits, max_digits)


def _make_card_validator(min_digits: int, max_digits: int) -> Test:
    def is_valid_card(match: Column) -> Column:
        def apply_luhn_weight(digit: Column, index: Column) -> Column:
            value = digit.cast("int") * (1 + index % 2)
            return when(value > 9, value - 9).otherwise(value)

        luhn_terms = transform(
            split(reverse(_extract_digits(match)), ""), apply_luhn_weight
        )
        passes_luhn = (
            aggregate(luhn_terms, lit(0), lambda acc, value: acc + value) % 10 == 0
        )
        return when(
            _make_digit_count_validator(min_digits, max_digits)(match), passes_luhn
        ).otherwise(False)

    return is_valid_card


def _has_valid_iban_checksum(match: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


def _make_regex_validator(pattern: str) -> Test:
    return lambda match: match.rlike(pattern)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OCTET = "(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2}))"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,30}"
_OWN_START = r"(?<![\w.+-])"
_OWN_END = r"(?![\w-]|\.[0-9])"
_EMAIL_DEFAULTS = {
    "kind": "email",
    "known": rf"(?i)\W(?:{EMAIL_TLDS})\z",
    "cues": "e-?mail|mail|mailto|contact|write",
}
_CARD_DEFAULTS = {
    "kind": "card",
    "hint": "[0-9]",
    "known": f"^(?:{CARD_ISSUERS})",
    "placeholder": r"^[0\x20-]*+\z",
    "cues": "card|visa|mastercard|amex|credit|debit",
    "checksum": True,
}
_PHONE_DEFAULTS = {
    "kind": "phone",
    "hint": "[0-9]",
    "known": rf"^(?:\+(?:{CALLING_CODES})|\([2-9])",
    "cues": "phone|telephone|tel|call|mobile|cell|fax",
}

RECOGNIZERS = (
    PiiRecognizer(
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        form=lambda _: lit(True),
        base=True,
        **_EMAIL_DEFAULTS,
    ),
    PiiRecognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint="[0-9]",
        form=_make_regex_validator(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"),
        known=r"^(?:10|172|192)\.",
        placeholder=r"^(?:0|127|255)\.",
        cues="ip|address|host|server|client",
        base=True,
    ),
    PiiRecognizer(
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        form=_make_card_validator(16, 19),
        base=True,
        **_CARD_DEFAULTS,
    ),
    PiiRecognizer(
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        form=_make_digit_count_validator(8, 15),
        base=True,
        **_PHONE_DEFAULTS,
    ),
    # The base patterns consume adjacent numbers and fail validation. These stop at the boundary.
    PiiRecognizer(
        pattern=rf"(?=[0-9]){_OWN_START}(?:[0-9]{{15,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}|"
        rf"[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{5}}){_OWN_END}",
        form=_make_card_validator(15, 19),
        **_CARD_DEFAULTS,
    ),
    PiiRecognizer(
        pattern=rf"(?=[+(0-9]){_OWN_START}(?:\+[0-9]{{1,3}}[ .-])?"
        rf"(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[.-])[0-9]{{3}}[.-][0-9]{{4}}{_OWN_END}",
        form=_make_regex_validator(r"^(?:\+|\(?[2-9])"),
        **_PHONE_DEFAULTS,
    ),
    PiiRecognizer(
        pattern=rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        hint=r"[\[(]at",
        form=_make_regex_validator(r"[A-Za-z]{2}\z"),
        **_EMAIL_DEFAULTS,
    ),
    PiiRecognizer(
        kind="secret",
        pattern=rf"(?<![A-Za-z0-9])(?:{KEY_PREFIXES})[A-Za-z0-9_-]{{16,}}+",
        hint=rf"(?=[Agsx])(?:{KEY_PREFIXES})",
        form=_make_regex_validator(r"^(?:A[KS]IA[A-Z0-9]{16}\z|.{0,80}[0-9])"),
        known=f"^(?:{KEY_PREFIXES})",
        placeholder="(?i)x{8}",
        cues=SECRET_NAMES,
    ),
    PiiRecognizer(
        kind="secret",
        pattern=rf"""(?<=[=:"' ])(?<=[=:] ?["']?)(?<=(?i:{SECRET_NAMES})["']? ?[=:] ?["']?)"""
        r"""[\w!#$%&*+/@-]{8,}+""",
        hint="[=:]",
        form=_make_regex_validator("[0-9]"),
        known="^[0-9a-fA-F]{16}",
        placeholder=r"(?i)^(?:x{4}|\*{4}|\$|changeme|your|\p{L}++\z)",
        cues=SECRET_NAMES,
    ),
    PiiRecognizer(
        kind="iban",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        hint="[0-9]",
        form=_has_valid_iban_checksum,
        checksum=True,
        known=f"^(?:{IBAN_COUNTRIES})",
        cues="iban|account|konto|compte|cuenta",
    ),
    PiiRecognizer(
        kind="ssn",
        pattern=rf"(?=[0-9]){_OWN_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_OWN_END}",
        hint="[0-9]",
        form=_make_regex_validator("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        known="^[0-7]",
        placeholder="^123-45-6789",
        cues="ssn|social security",
    ),
    PiiRecognizer(
        kind="address",
        pattern=rf"(?=[0-9]){_OWN_START}[0-9]{{1,5}}"
        rf"(?: {_CAPITALISED_WORD}){{1,3}} (?:{STREET_TYPES})\b",
        hint="[0-9]",
        form=_make_regex_validator("^[1-9]"),
        known=rf"(?:{STREET_TYPES})\z",
        cues="address|lives?|living|resides?|ship|deliver",
    ),
    PiiRecognizer(
        kind="name",
        pattern=rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{GIVEN_NAMES}) {_CAPITALISED_WORD}|"
        rf"(?<=(?<!\p{{L}})(?:{TITLES}) ){_CAPITALISED_WORD} {_CAPITALISED_WORD})(?!\p{{L}})",
        hint=r"\p{Lu}\p{Ll}{1,30}+ \p{Lu}",
        form=_make_regex_validator(r"^(\S+) (?!\1\z)"),
        known=f"^(?:{GIVEN_NAMES}) ",
        placeholder=r" Doe\z",
        cues=f"{TITLES}|name|dear|signed|contact",
    ),
)
