"""Parsing and validation rules for raw text cells.

Spark's built-in casts are too lenient for ingestion: they accept ``2022`` as a date, ``1e3`` as a
decimal and ``y`` as true. A cell is therefore cast only after its format has been validated.

The functions return SQL strings, so all of a table's rules reach Spark as a single expression.
"""

from __future__ import annotations

from wardbook.schema import BOOLEAN, DATE, TEXT, Field

# Accepted input formats.
_TRUE_PATTERN = r"(?i)\A\p{IsWhite_Space}*(true|1|yes)\p{IsWhite_Space}*\z"
_TYPE_PATTERNS = {
    "integer": r"\A *[+-]?[0-9]+ *\z",
    "decimal": r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def is_non_empty(field: Field) -> str:
    """Return a non-null predicate for a non-empty cell. Whitespace counts as content."""
    return f"({field.name} IS NOT NULL AND {field.name} != '')"


def _has_valid_format(field: Field) -> str:
    return f"{field.name} RLIKE r'{_TYPE_PATTERNS[field.type.typeName()]}'"


def text(field: Field) -> str:
    """Return the cell's text, converting an empty string to null."""
    return f"if({field.name} = '', NULL, {field.name})"


def value(field: Field) -> str:
    """Cast the cell to its column type. Blank or invalid input is null, or false for a boolean."""
    if field.type == TEXT:
        return text(field)
    if field.type == BOOLEAN:
        return f"coalesce({field.name} RLIKE r'{_TRUE_PATTERN}', false)"
    validated = f"if({_has_valid_format(field)}, {field.name}, NULL)"
    return f"try_cast({validated} AS {field.type.simpleString()})"


def format_value(field: Field) -> str:
    """Format a stored value as it would appear in a delivery file; the inverse of ``value``."""
    if field.type == BOOLEAN:
        return f"CASE {field.name} WHEN true THEN 'True' WHEN false THEN 'False' END"
    return f"string({field.name})"


def unreadable(field: Field) -> str | None:
    """Return a predicate for a non-empty, unparseable number or date; None for other types."""
    if field.type in (TEXT, BOOLEAN):
        return None
    return f"({is_non_empty(field)} AND {value(field)} IS NULL)"


# Each rule below returns SQL that evaluates to an error code, or to null for a valid cell. A rule
# that doesn't apply to the field returns None.


def missing(field: Field) -> str | None:
    """Flag a required cell that is null or empty as ``missing``."""
    return f"if({is_non_empty(field)}, NULL, 'missing')" if field.required else None


def misfit(field: Field) -> str | None:
    """Flag a cell that doesn't fit its type as ``too_long``, ``malformed`` or ``overflow``."""
    if field.type == BOOLEAN:
        return None
    if field.type == TEXT:
        return f"if(length({field.name}) > {field.width}, 'too_long', NULL)"
    if field.type == DATE:
        return f"if({unreadable(field)}, 'malformed', NULL)"
    return f"if({unreadable(field)}, if({_has_valid_format(field)}, 'overflow', 'malformed'), NULL)"


def disallowed(field: Field) -> str | None:
    """Flag a cell that violates a value constraint as ``out_of_range`` or ``not_allowed``."""
    if field.bounds:
        low, high = field.bounds
        return f"if({value(field)} NOT BETWEEN {low} AND {high}, 'out_of_range', NULL)"
    if field.allowed:
        return f"if({field.name} NOT IN {('', *field.allowed)}, 'not_allowed', NULL)"
    return None
