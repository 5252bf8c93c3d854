"""SQL expressions for trimming, null handling, numeric parsing, rounding and UTC timestamps."""

from redtag.functions.sql import case_when, literal

# Characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# Strings that represent missing values in CSV files.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_EXACT_NUMBER_PATTERN = literal(rf"\A{_NUMBER_PATTERN}\z")
_PADDED_NUMBER_PATTERN = literal(
    rf"\A\p{{IsWhite_Space}}*+{_NUMBER_PATTERN}\p{{IsWhite_Space}}*+\z"
)


def trimmed(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def trim_to_null(text: str) -> str:
    """Trim ``text`` and replace an empty result with null."""
    return f"nullif({trimmed(text)}, '')"


def is_finite(number: str) -> str:
    """Check that ``number`` is neither NaN nor infinite. Null input yields null."""
    return f"(abs({number}) < double('inf'))"


def finite(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(number)}, {number}, NULL)"


def null_if_missing(field: str) -> str:
    """Replace CSV null markers with null, leaving other values unchanged."""
    return f"if({field} IN ({', '.join(map(literal, NULL_MARKERS))}), NULL, {field})"


def is_numeric(text: str) -> str:
    """Check whether the entire string is a decimal number such as ``88``, ``+9``, ``7.`` or ``1.2e1``."""
    return f"({text} RLIKE {_EXACT_NUMBER_PATTERN})"


def parse_number(field: str) -> str:
    """Parse a CSV field as a double, allowing surrounding whitespace. Invalid values yield null.

    A plain cast is too permissive: Spark accepts ``98.6F`` and ``0x1p3`` as numbers. Trimming is
    expensive, so the unpadded case is checked first.
    """
    unpadded_branch = (is_numeric(field), f"double({field})")
    padded_branch = (
        f"{field} RLIKE {_PADDED_NUMBER_PATTERN}",
        f"double({trimmed(field)})",
    )
    return case_when([unpadded_branch, padded_branch])


def round_half_even(number: str, decimals: int) -> str:
    """Round ``number`` to ``decimals`` places with ties to even, avoiding a BigDecimal conversion."""
    return f"(rint(({number}) * 1e{decimals}D) / 1e{decimals}D)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def format_as_integer(number: str) -> str:
    """Format a finite ``number`` as an integer string, truncating toward zero."""
    return f"if(abs({number}) < 1e18D, string(bigint({number})), format_string('%.0f', {number}))"


def format_utc(timestamp: str, pattern: str) -> str:
    """Format a timestamp in UTC, regardless of the session time zone."""
    utc_timestamp = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"date_format({utc_timestamp}, {literal(pattern)})"


def start_of_period(timestamp: str, seconds: int) -> str:
    """Floor a timestamp to the start of its UTC tumbling window of the given length."""
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {seconds}))"
