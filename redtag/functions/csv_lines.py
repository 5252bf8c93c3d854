"""SQL expressions for parsing CSV lines with an unknown schema.

``from_csv`` is unsuitable for uploads because it requires a fixed schema and silently repairs malformed quoting.
"""

from redtag.functions.sql import case_when, literal

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'"{_QUOTED_CONTENT}"|[^",]*+'
_UNTERMINATED_RECORD = rf'(?:(?:{_FIELD}),)*+"{_QUOTED_CONTENT}'
_RECORD = literal(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z")
_FIELD_AND_COMMA = literal(rf"({_FIELD}),")


def _matches(line: str, pattern: str, without_quotes: bool) -> str:
    anchored_pattern = literal(rf"\A{pattern}\z")
    return f"""if(contains({line}, '"'), {line} RLIKE {anchored_pattern}, {literal(without_quotes)})"""


def opens_quoted_field(line: str) -> str:
    """Check whether a line is a valid start of a record and ends inside a quoted field."""
    return _matches(line, _UNTERMINATED_RECORD, without_quotes=False)


def continues_quoted_field(line: str) -> str:
    """Check whether a line starting inside a quoted field is well-formed and also ends inside one."""
    return _matches(
        line, f'{_QUOTED_CONTENT}(?:",{_UNTERMINATED_RECORD})?', without_quotes=True
    )


def closes_quoted_field(line: str) -> str:
    """Check whether a line starting inside a quoted field completes a well-formed record."""
    return _matches(
        line, f'{_QUOTED_CONTENT}"(?:,(?:{_FIELD}))*+', without_quotes=False
    )


def parse_csv_fields(line: str) -> str:
    """Parse an RFC 4180 record into an array of unquoted fields, or null if the line is malformed."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA}, 1)"
    unquoted = """if(startswith(raw, '"'), replace(substring(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return case_when(
        [
            (f"""NOT contains({line}, '"')""", f"split({line}, ',', -1)"),
            (f"{line} RLIKE {_RECORD}", f"transform({raw_fields}, raw -> {unquoted})"),
        ]
    )
