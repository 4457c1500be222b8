"""Detection, normalization, surrogate generation and formatting for structured PII identifiers."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    isnotnull,
    left,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from playgauge.llm.person_names import RandomSource, random_character

_ALPHANUMERIC = "0-9A-Za-zÀ-ÖØ-öø-ɏΆ-ώЀ-ӿ"
_MAILBOX = f"[{_ALPHANUMERIC}._%+-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4 = rf"(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
)
_INTERNATIONAL_PHONE = (
    rf"\+\d{{1,3}}(?: ?\(\d{{1,4}}\))?(?:(?! {_IPV4})[ .-]?\d){{6,12}}"
)
_COUNTRY_CODE = r"^(?:\+[17]|\+\d{1,3}(?=\D)|\+\d\d|1(?=\D))"

# Mappings from regex character class to replacement alphabet. The first matching class is used.
_DIGITS = {r"\d": string.digits}
_HEX_DIGITS = {**_DIGITS, "[a-f]": "abcdef"}
_ACCOUNT_CHARACTERS = {**_DIGITS, "[A-Z]": string.ascii_uppercase}
_MAIL_CHARACTERS = {
    **_DIGITS,
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρτυφχψω",
    r"\p{L}": string.ascii_lowercase,
}


class IdentifierType(NamedTuple):
    """Detection and pseudonymization rules for one type of identifier.

    A match of ``pattern`` is accepted if it passes ``is_valid``. ``identity`` normalizes a mention
    to its canonical form, ``invent`` generates a surrogate of the same format, and ``spell``
    formats a canonical value to match the original mention.
    """

    kind: str
    pattern: str
    identity: Callable[[Column], Column]
    invent: Callable[[Column, RandomSource], Column]
    spell: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = isnotnull


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate ``segments``, placing one element of ``insertions`` between each adjacent pair."""
    return array_join(
        zip_with(segments, insertions, lambda a, b: concat_ws("", a, b)), ""
    )


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _strip_separators(mention: Column) -> Column:
    return regexp_replace(mention, "[^0-9A-Z]", "")


def _randomize_characters(
    text: Column, rng: RandomSource, alphabets: Mapping[str, str]
) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        choices = (
            when(
                character.rlike(pattern),
                random_character(alphabets[pattern], rng, index),
            )
            for pattern in alphabets
        )
        return coalesce(*choices, character)

    return array_join(transform(_split_characters(text), replace_character), "")


def _match_format(identity: Column, mention: Column) -> Column:
    return interleave(split(mention, "[0-9A-Z]"), _split_characters(identity))


def _match_case(identity: Column, mention: Column) -> Column:
    is_upper = (mention == upper(mention)) & (mention != lower(mention))
    return when(is_upper, upper(identity)).otherwise(identity)


def _generate_email(address: Column, rng: RandomSource) -> Column:
    """Randomize the local part and first domain label, preserving format, under an undeliverable domain."""
    prefix = regexp_extract(address, "^[^@]*@[^.]*", 0)
    return concat(
        _randomize_characters(prefix, rng, _MAIL_CHARACTERS), lit(".example.net")
    )


def _generate_ipv4(address: Column, rng: RandomSource) -> Column:
    def generate_octet(octet: Column, index: Column) -> Column:
        range_starts = lit([1, 10, 100])
        range_sizes = lit([9, 90, 155])
        range_idx = length(octet) - 1
        return (range_starts[range_idx] + rng(index, range_sizes[range_idx])).cast(
            "string"
        )

    return array_join(transform(split(address, r"\."), generate_octet), ".")


def _strip_country_code(phone: Column) -> Column:
    return regexp_replace(phone, _COUNTRY_CODE, "")


def _generate_phone(number: Column, rng: RandomSource) -> Column:
    """Generate a phone number whose area code and exchange code do not start with 0 or 1."""

    def generate_digit(_: Column, index: Column) -> Column:
        leading_digit = random_character("23456789", rng, index)
        any_digit = random_character(string.digits, rng, index)
        return when(index.isin(0, 3), leading_digit).otherwise(any_digit)

    return array_join(transform(_split_characters(number), generate_digit), "")


def _format_phone(number: Column, mention: Column) -> Column:
    country_code = regexp_extract(mention, _COUNTRY_CODE, 0)
    return concat(country_code, _match_format(number, _strip_country_code(mention)))


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(_split_characters(reverse(number)), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10


def _generate_card_number(number: Column, rng: RandomSource) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit, which identifies the network."""
    middle_digits = substr(number, lit(2), length(number) - 2)
    payload = concat(
        left(number, lit(1)), _randomize_characters(middle_digits, rng, _DIGITS)
    )
    check_digit = (10 - _luhn_remainder(concat(payload, lit("0")))) % 10
    return concat(payload, check_digit.cast("string"))


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(_split_characters(rotated), lit(0), update_remainder)


def _generate_iban(iban: Column, rng: RandomSource) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country_code = left(iban, lit(2))
    account = _randomize_characters(substr(iban, lit(5)), rng, _ACCOUNT_CHARACTERS)
    check_digits = 98 - _iban_remainder(concat(country_code, lit("00"), account))
    return concat(country_code, lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_ssn(number: Column, rng: RandomSource) -> Column:
    """Generate a Social Security number starting with 9, since those are never issued."""
    return concat(lit("9"), _randomize_characters(substr(number, lit(2)), rng, _DIGITS))


_EMAIL = IdentifierType(
    "email",
    rf"{_MAILBOX}++@(?:[{_ALPHANUMERIC}-]{{1,63}}\.){{1,20}}\p{{L}}[{_ALPHANUMERIC}]{{1,62}}",
    lower,
    _generate_email,
    _match_case,
)
_NUMERIC_IDENTIFIERS = (
    IdentifierType("ipv4", _IPV4, lower, _generate_ipv4, _match_case),
    IdentifierType(
        "ipv6",
        r"(?=[A-Fa-f:]{0,38}\d)"
        rf"(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?=\w{{4}}:)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})",
        lower,
        lambda address, rng: _randomize_characters(address, rng, _HEX_DIGITS),
        _match_case,
    ),
    IdentifierType(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _strip_separators,
        _generate_iban,
        _match_format,
        lambda mention: _iban_remainder(_strip_separators(mention)) == 1,
    ),
    IdentifierType(
        "card",
        r"[2-9](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})",
        _strip_separators,
        _generate_card_number,
        _match_format,
        lambda mention: _luhn_remainder(_strip_separators(mention)) == 0,
    ),
    IdentifierType(
        "ssn",
        r"(?<!\d-)\d{3}-\d\d-\d{4}(?!-\d)",
        _strip_separators,
        _generate_ssn,
        _match_format,
    ),
    IdentifierType(
        "phone",
        f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}",
        lambda mention: _strip_separators(_strip_country_code(mention)),
        _generate_phone,
        _format_phone,
    ),
)
IDENTIFIERS = (_EMAIL, *_NUMERIC_IDENTIFIERS)

# Every identifier contains one of these characters, and this check is much cheaper than the full regex.
PREFILTER_PATTERN = "[0-9@]"
IDENTIFIER_PATTERN = (
    rf"(?<!{_MAILBOX}){_EMAIL.pattern}"
    rf"|(?<![0-9A-Za-z])(?<!\d\.)(?:{'|'.join(identifier.pattern for identifier in _NUMERIC_IDENTIFIERS)})(?![0-9A-Za-z])"
)
