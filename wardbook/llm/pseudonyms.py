"""Format-preserving pseudonymisation of PII, using only Spark SQL expressions.

Each validated value is encoded as an array of small integers and permuted by a keyed Feistel
network. The pseudonym has the same length and layout and passes the same validation. Equal values
get equal pseudonyms across documents and notations, distinct values never collide, and the mapping
is reversible with the key. No lookup table or shuffle is needed.

This is pseudonymisation, not anonymisation: value frequencies are preserved, names and street
addresses are not detected, and in a format with n possible values, a value maps to itself with
probability 1/n.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.expressions import bind, extract_matches

# Maps an array of integers and their radices to another array with the same radices.
Permute = Callable[[Column, Column], Column]

_NUM_ROUNDS = 10

# Dates are permuted within a range of 270 × 271 days, from the base date into 2100.
_BASE_DATE = date(1900, 1, 1)
_DAY_RADICES = (270, 271)

# Per date format: Spark datetime pattern, regex, and capture groups in ISO order.
_DATE_FORMATS = (
    ("yyyy-MM-dd", r"(\d{4})-(\d\d)-(\d\d)", "$1-$2-$3"),
    ("yyyy/MM/dd", r"(\d{4})/(\d\d)/(\d\d)", "$1-$2-$3"),
    ("dd.MM.yyyy", r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1"),
    ("MM/dd/yyyy", r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2"),
)

# Each character of an email address is replaced by one from the same alphabet.
_LOWERCASE_LETTERS = (string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
_ALPHABETS = (
    string.digits,
    *_LOWERCASE_LETTERS,
    *(letters.upper() for letters in _LOWERCASE_LETTERS),
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MAILBOX = r"[\p{L}\p{N}._%+-]"
_DOMAIN = r"(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,63}"


@dataclass(frozen=True)
class PiiFormat:
    """A PII type, defined by its detection regex, rewrite function and validator."""

    name: str
    pattern: str
    rewrite: Callable[[Column, Permute], Column]
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


def feistel(
    symbols: Column, radices: Column, *, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed permutation over arrays whose i-th element is in ``0 .. radices[i] - 1``.

    The even and odd indices form the two halves. Each round shifts one half by offsets derived
    with SHA-256 from the key and the other half. The inverse subtracts them in reverse order.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        def is_active(index: Column) -> Column:
            return (index + round_index) % 2 == 0

        def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, index), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            shifted = F.pmod(
                symbol - shift if inverse else symbol + shift, radices[index]
            )
            return F.when(is_active(index), shifted).otherwise(symbol)

        inactive_half = F.filter(state, lambda _, index: ~is_active(index)).cast(
            "array<string>"
        )
        return bind(
            F.concat_ws("|", key, F.size(state), round_index, inactive_half),
            lambda seed: F.transform(
                state, lambda symbol, index: shift_symbol(seed, symbol, index)
            ),
        )

    round_indices = list(range(_NUM_ROUNDS))
    rounds = F.lit(round_indices[::-1] if inverse else round_indices)
    return F.aggregate(rounds, symbols.cast("array<long>"), apply_round)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th replacement."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements.cast("array<string>"),
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.array_join(parts, "")


def _extract_digits(value: Column) -> Column:
    return extract_matches(value, r"\d").cast("array<long>")


def _permute_digits(value: Column, permute: Permute) -> Column:
    radices = F.array_repeat(F.lit(10), F.length(value))
    return _replace_matches(value, r"\d", permute(_extract_digits(value), radices))


def _luhn_remainder(value: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(_extract_digits(value)),
        lambda digit, index: F.when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return (
        F.aggregate(terms, F.lit(0).cast("long"), lambda total, term: total + term) % 10
    )


def _permute_card_number(value: Column, permute: Permute) -> Column:
    return bind(
        _permute_digits(F.left(value, F.length(value) - 1), permute),
        lambda payload: F.concat(
            payload, F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), 10)
        ),
    )


def _iban_remainder(value: Column) -> Column:
    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    numbers = F.transform(
        extract_matches(rotated, r"\w"), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, number: (acc * F.when(number < 10, 10).otherwise(100) + number)
        % 97,
    )


def _permute_iban(value: Column, permute: Permute) -> Column:
    country_code = F.substring(value, 1, 2)

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(
            F.concat(country_code, F.lit("00"), account)
        )
        return F.concat(
            country_code, F.lpad(check_digits.cast("string"), 2, "0"), account
        )

    return bind(_permute_digits(F.substr(value, F.lit(5)), permute), build_iban)


def _permute_phone_number(value: Column, permute: Permute) -> Column:
    country_code = F.regexp_extract(value, r"^(?:\+1|\+\d\d?)?", 0)
    return F.concat(
        country_code,
        _permute_digits(F.substr(value, F.length(country_code) + 1), permute),
    )


def _permute_ssn(value: Column, permute: Permute) -> Column:
    """Permute an SSN, keeping the area in 001-899 (except 666) and the group and serial nonzero."""
    area, group, serial = (
        F.split(value, "-")[index].cast("long") for index in range(3)
    )
    ranks = F.array(area - 1 - (area > 666).cast("long"), group - 1, serial - 1)
    return bind(
        permute(ranks, F.lit([898, 99, 9999])),
        lambda parts: F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("long"),
            parts[1] + 1,
            parts[2] + 1,
        ),
    )


def _permute_ip_address(value: Column, permute: Permute) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")

    def select_by_width(*choices: int) -> Column:
        return F.transform(
            octets, lambda octet: F.lit(list(choices))[F.length(octet) - 1]
        )

    lower_bounds = select_by_width(0, 10, 100)
    ranks = F.zip_with(
        octets, lower_bounds, lambda octet, low: octet.cast("long") - low
    )
    permuted = F.zip_with(
        permute(ranks, select_by_width(10, 90, 156)),
        lower_bounds,
        lambda rank, low: rank + low,
    )
    return F.array_join(permuted.cast("array<string>"), ".")


def _dispatch_by_date_format(
    value: Column, handler: Callable[[str, Column], Column]
) -> Column:
    """Return ``handler(pattern, iso_string)`` for the date format that ``value`` matches."""
    return F.coalesce(
        *(
            F.when(
                value.rlike(regex),
                handler(pattern, F.regexp_replace(value, regex, iso_template)),
            )
            for pattern, regex, iso_template in _DATE_FORMATS
        )
    )


def _day_number(value: Column) -> Column:
    return F.datediff(
        _dispatch_by_date_format(value, lambda _, iso: iso).try_cast("date"),
        F.lit(_BASE_DATE),
    )


def _is_valid_date(value: Column) -> Column:
    return _day_number(value).between(0, _DAY_RADICES[0] * _DAY_RADICES[1] - 1)


def _permute_date(value: Column, permute: Permute) -> Column:
    radix = _DAY_RADICES[1]
    symbols = bind(
        _day_number(value), lambda day: F.array(F.floor(day / radix), day % radix)
    )
    day_offset = bind(
        permute(symbols, F.lit(list(_DAY_RADICES))),
        lambda parts: parts[0] * radix + parts[1],
    )
    return bind(
        F.date_add(F.lit(_BASE_DATE), day_offset.cast("int")),
        lambda day: _dispatch_by_date_format(
            value, lambda pattern, _: F.date_format(day, pattern)
        ),
    )


def _permute_email(value: Column, permute: Permute) -> Column:
    """Permute an email address, preserving the TLD, punctuation and unsupported letters."""
    char_pattern = rf"[{''.join(_ALPHABETS)}](?=.*\.)"
    chars = extract_matches(value, char_pattern)

    def find_alphabet(char: Column) -> Column:
        return F.filter(
            F.lit(list(_ALPHABETS)), lambda alphabet: alphabet.contains(char)
        )[0]

    def permute_chars(alphabets: Column) -> Column:
        ranks = F.zip_with(
            chars, alphabets, lambda char, alphabet: F.position(char, alphabet) - 1
        )
        permuted = permute(
            ranks, F.transform(alphabets, lambda alphabet: F.length(alphabet))
        )
        return F.zip_with(
            alphabets,
            permuted,
            lambda alphabet, rank: F.substr(alphabet, rank + 1, F.lit(1)),
        )

    return _replace_matches(
        value, char_pattern, bind(F.transform(chars, find_alphabet), permute_chars)
    )


def _permute_hex_secret(value: Column, permute: Permute) -> Column:
    nibbles = F.transform(
        extract_matches(value, "."), lambda char: F.conv(char, 16, 10)
    )
    permuted = permute(nibbles, F.array_repeat(F.lit(16), F.length(value)))
    return bind(
        F.array_join(F.transform(permuted, lambda nibble: F.hex(nibble)), ""),
        lambda upper_hex: F.when(value.rlike("[A-F]"), upper_hex).otherwise(
            F.lower(upper_hex)
        ),
    )


# If two formats match at the same position, the one listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email", rf"(?<!{_MAILBOX}){_MAILBOX}{{1,256}}+@{_DOMAIN}", _permute_email
    ),
    PiiFormat(
        "secret",
        r"(?<!\p{XDigit})(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?!\p{XDigit})",
        _permute_hex_secret,
    ),
    PiiFormat(
        "iban",
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d[A-Z\d]{0,2})?(?!\w)",
        _permute_iban,
        lambda value: (_iban_remainder(value) == 1)
        & F.substring(value, 3, 2).between("02", "98"),
    ),
    PiiFormat(
        "phone",
        r"(?<!\d)(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ -]?\d){7,14})(?!\d)",
        _permute_phone_number,
    ),
    PiiFormat(
        "card",
        r"(?<!\d)(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
        _permute_card_number,
        lambda value: _luhn_remainder(value) == 0,
    ),
    PiiFormat(
        "ssn",
        r"(?<!\d)(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!\d)",
        _permute_ssn,
    ),
    PiiFormat(
        "ip_address",
        rf"(?<!\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
        _permute_ip_address,
    ),
    PiiFormat(
        "date",
        rf"(?<!\d)(?:{'|'.join(regex for _, regex, _ in _DATE_FORMATS)})(?!\d)",
        _permute_date,
        _is_valid_date,
    ),
)


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace valid PII in ``text`` with pseudonyms. Other columns and null texts are unchanged.

    Rows are rewritten independently, so duplicate rows are preserved. Values that fail validation,
    such as a card number with the wrong check digit, are left unchanged. Texts with neither a digit
    nor an @ are assumed to contain no PII and are skipped.
    """
    return _rewrite_pii(docs, key, formats, inverse=False)


def depseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and formats."""
    return _rewrite_pii(docs, key, formats, inverse=True)


def detect_pii_types(
    text: Column, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Return the format name of each valid PII value in order, or an empty array for null text."""
    names = F.transform(
        extract_matches(text, _combine_patterns(formats)),
        lambda value: _dispatch_by_format(value, formats, lambda fmt: F.lit(fmt.name)),
    )
    return F.when(_may_contain_pii(text), F.array_compact(names)).otherwise(F.array())


def _may_contain_pii(text: Column) -> Column:
    return text.rlike("[0-9@]")


def _combine_patterns(formats: Sequence[PiiFormat]) -> str:
    return "|".join(fmt.pattern for fmt in formats)


def _dispatch_by_format(
    value: Column, formats: Sequence[PiiFormat], handler: Callable[[PiiFormat], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(
                value.rlike(f"^(?:{fmt.pattern})$") & fmt.is_valid(value), handler(fmt)
            )
            for fmt in formats
        )
    )


def _rewrite_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], *, inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    # Use a scalar subquery instead of a literal to keep the secret out of the logged physical plan.
    digest = hashlib.sha256(key.encode()).hexdigest()
    secret = docs.sparkSession.sql("VALUES (:digest)", {"digest": digest}).scalar()
    key_col = f"key_{uuid4().hex}"
    text = F.col("text")
    pattern = _combine_patterns(formats)

    def rewrite_value(value: Column, fmt: PiiFormat) -> Column:
        tweaked_key = F.concat(F.col(key_col), F.lit(fmt.name))

        def permute(symbols: Column, radices: Column) -> Column:
            return bind(
                radices, partial(feistel, symbols, key=tweaked_key, inverse=inverse)
            )

        return fmt.rewrite(value, permute)

    replacements = F.transform(
        extract_matches(text, pattern),
        lambda value: F.coalesce(
            _dispatch_by_format(value, formats, partial(rewrite_value, value)), value
        ),
    )
    rewritten = F.when(
        _may_contain_pii(text), _replace_matches(text, pattern, replacements)
    ).otherwise(text)
    return docs.withColumn(key_col, secret).withColumn("text", rewritten).drop(key_col)
