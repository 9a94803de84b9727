"""SQL expressions that normalise free text and codes in a named column."""

from __future__ import annotations

_SEPARATOR = r"([^\p{L}\p{Nd}])"
_PLAIN_WORDS = r"\A[A-Za-z ]*+\z"

# Letters whose title case and upper case differ, such as U+00DF and U+01C6. None is above U+FB17.
_IRREGULAR_CASE_CHARS = "".join(
    char for char in map(chr, range(0xFB18)) if char.title() != char.upper()
)


def title_case(column: str) -> str:
    """Capitalise every run of letters and digits: ``self-pay`` becomes ``Self-Pay``.

    ``initcap`` only splits words on spaces, so a temporary space is added after each separator.
    Most values have no other separators and take a fast path. A higher-order function over the
    words would be simpler, but would disable code generation for the whole projection.
    """
    spaced = f"regexp_replace(`{column}`, r'{_SEPARATOR}', '$1 ')"
    has_irregular = f"`{column}` RLIKE '(?![ -~])[{_IRREGULAR_CASE_CHARS}]'"
    capitalised = (
        f"if({has_irregular}, {_with_upper_case_initials(spaced)}, initcap({spaced}))"
    )
    title_cased = f"regexp_replace({capitalised}, r'{_SEPARATOR} ', '$1')"
    return f"if(`{column}` RLIKE r'{_PLAIN_WORDS}', initcap(`{column}`), {title_cased})"


def normalise_code(column: str) -> str:
    """Trim surrounding spaces from a code and convert it to upper case."""
    return f"upper(trim(`{column}`))"


def _with_upper_case_initials(spaced: str) -> str:
    """Apply ``initcap``, converting irregular initials to upper case instead of title case.

    These initials are escaped with ``_``, then replaced from a lookup list appended to the text.
    In the input, a space follows every ``_`` and ``|``, so neither can be mistaken for a marker.
    """
    escaped = f"initcap(regexp_replace({spaced}, '(?<![^ ])[{_IRREGULAR_CASE_CHARS}]', '_$0'))"
    case_lookup = "".join(
        f"|{letter}{letter.upper()}" for letter in _IRREGULAR_CASE_CHARS
    )
    lookup_pattern = r"(?s)_(\S)(?=.*\|\1([^|]+))|\|\S.*"
    return f"regexp_replace({escaped} || '{case_lookup}', r'{lookup_pattern}', '$2')"
