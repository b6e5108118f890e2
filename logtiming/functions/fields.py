"""Column expressions that cut a log header line into its fields.

A header line looks like::

    [MM-dd-yy HH:mm:ss:SSS ZONE] [thread] [ip] [account] LEVEL class:line - message

The cut is positional: the line is split at single spaces into at most seven
pieces and each field is taken from a fixed piece by fixed offsets.  Brackets
are not checked, so ``(t) <ip> {a}`` parses, and an unpadded level or a space
inside a thread name shifts the fields instead of failing.  Everything here is
a plain Catalyst expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, which the log format's trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Kinds of physical lines.
HEADER = "header"
MALFORMED = "malformed"
CONTINUATION = "continuation"


# A header as the positional cut accepts it: seven pieces, the first six long enough, then a level, a colon and " - ".
# One pattern, because a filter would split the line anew for each piece that it looks at.
HEADER_LINE = r"(?s)^\[[^ ]* [^ ]* [^ ]+ [^ ]{2,} [^ ]{2,} [^ ]{2,} (?=[^:]{6,}:).*? - "


def trim_control(col: Column) -> Column:
    """Drop leading and trailing characters U+0000..U+0020 (Spark's ``trim`` drops spaces only)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def pieces(line: Column) -> Column:
    """The line split at every single space into at most seven pieces (the last keeps the rest)."""
    return F.split(line, " ", 7)


def _piece(p: Column, i: int) -> Column:
    return F.get(p, i)


def is_header_line(line: Column) -> Column:
    """True when a line is an entry header: it starts with ``[`` and every positional cut succeeds.

    The timestamp is not validated here; a header with an impossible date is still a header.
    """
    return F.coalesce(line.startswith("[") & line.rlike(HEADER_LINE), F.lit(False))


def line_kind(line: Column) -> Column:
    """``header``, ``malformed`` (a ``[`` line that does not parse) or ``continuation``."""
    return (
        F.when(is_header_line(line), F.lit(HEADER))
        .when(line.startswith("["), F.lit(MALFORMED))
        .otherwise(F.lit(CONTINUATION))
    )


def _inner(col: Column) -> Column:
    """The piece without its first and last character, whatever they are."""
    return col.substr(F.lit(2), F.length(col) - 2)


def remove_quotes(col: Column) -> Column:
    """Delete every ASCII double quote; other quote characters are kept."""
    return F.replace(col, F.lit('"'), F.lit(""))


def raw_message(line: Column | None = None, p: Column | None = None) -> Column:
    """The message part of a header line before double quotes are removed."""
    rest = _piece(pieces(line) if p is None else p, 6)
    return rest.substr(F.instr(rest, " - ") + 3, F.lit(1 << 30))


def quote_count(text: Column) -> Column:
    """Number of ASCII double quotes in ``text``."""
    return F.length(text) - F.length(remove_quotes(text))


def header_fields(line: Column | None = None, p: Column | None = None) -> dict[str, Column]:
    """The nine string fields of a header line, keyed by output column name.

    Pass the line, or its :func:`pieces` as ``p`` when they are already a column (so the
    line is split once).  Only meaningful where :func:`is_header_line` holds.  ``message``
    is the text after the first ``" - "`` with double quotes removed and nothing trimmed.
    """
    p = pieces(line) if p is None else p
    p1, p2, p3 = _piece(p, 0), _piece(p, 1), _piece(p, 2)
    rest = _piece(p, 6)
    colon = F.instr(rest, ":")
    after_colon = rest.substr(colon + 1, F.lit(1 << 30))
    return {
        "ts_text": F.concat(p1.substr(F.lit(2), F.lit(1 << 30)), F.lit(" "), p2),
        "zone": p3.substr(F.lit(1), F.length(p3) - 1),
        "thread": _inner(_piece(p, 3)),
        "ip": _inner(_piece(p, 4)),
        "account_id": _inner(_piece(p, 5)),
        "log_level": trim_control(rest.substr(F.lit(1), F.lit(5))),
        "class_name": trim_control(rest.substr(F.lit(7), colon - 7)),
        "class_line": trim_control(F.substring_index(after_colon, " - ", 1)),
        "message": remove_quotes(raw_message(p=p)),
    }


ENTRY_FIELDS = [
    "ts_text",
    "zone",
    "thread",
    "ip",
    "account_id",
    "log_level",
    "class_name",
    "class_line",
    "message",
]


def header_field_columns(line: Column) -> list[Column]:
    """:func:`header_fields` as a list of aliased columns in entry order."""
    fields = header_fields(line)
    return [fields[name].alias(name) for name in ENTRY_FIELDS]
