"""Strict parsers for instrument text output. Unparseable values become null."""

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
PADDING_PATTERN = r"[ \t]*+"

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_ESCAPE = "\x1b"


def full_match_pattern(pattern: str) -> str:
    """Anchor `pattern` to match the whole string, allowing surrounding spaces and tabs."""
    return rf"\A{PADDING_PATTERN}(?:{pattern}){PADDING_PATTERN}\z"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces and tabs from `text`."""
    return F.btrim(text, F.lit(" \t"))


def is_not_blank(text: Column) -> Column:
    """Check whether `text` contains any character other than spaces and tabs."""
    return F.octet_length(trimmed(text)) > 0


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    # Modulo infinity leaves finite numbers unchanged and turns the rest into NaN, so `value` is
    # evaluated only once.
    return F.nanvl(value % math.inf, F.lit(None))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number. Unlike a cast, this rejects `nan`, `inf`, `1d` and hex."""
    return finite_or_null(
        F.when(text.rlike(full_match_pattern(NUMBER_PATTERN)), text).try_cast("double")
    )


def to_number_or_infinity(text: Column) -> Column:
    """Like `to_number`, but also accept `inf` and `infinity`, with any sign and in any case."""
    infinity_text = F.when(
        text.rlike(full_match_pattern("[+-]?(?i:inf|infinity)")), trimmed(text)
    )
    return F.coalesce(to_number(text), infinity_text.try_cast("double"))


def to_whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse an integer that fits `data_type`, rejecting decimal points and exponents."""
    return F.when(text.rlike(full_match_pattern(INTEGER_PATTERN)), text).try_cast(
        data_type
    )


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid sequences."""
    text = raw.cast("string")
    # Spark replaces invalid bytes with U+FFFD. Escape any U+FFFD already in the text so that only
    # the ones Spark inserts are removed.
    escapes = [(_ESCAPE, f"{_ESCAPE}0"), (_REPLACEMENT_CHAR, f"{_ESCAPE}1")]
    repaired = text
    for char, escaped in escapes:
        repaired = F.replace(repaired, F.lit(char), F.lit(escaped))
    repaired = F.replace(F.make_valid_utf8(repaired), F.lit(_REPLACEMENT_CHAR))
    for char, escaped in reversed(escapes):
        repaired = F.replace(repaired, F.lit(escaped), F.lit(char))
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def split_lines(raw: Column) -> Column:
    """Split a file's bytes into an array of lines.

    A leading byte-order mark is dropped. CRLF, CR and LF are all line terminators, and a trailing
    terminator does not produce an extra empty line.
    """
    line = r"(?:\A\x{FEFF})?+(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)"
    return F.regexp_extract_all(decode_utf8(raw), F.lit(rf"\G{line}"), 1)


def split_quoted(line: Column) -> Column:
    """Split a CSV line into fields, ignoring commas inside double quotes."""
    quoted_pattern = r'(?:[^"]++|"")*+'
    field_pattern = (
        rf'\G(?:"(?={quoted_pattern}",))?+((?<="){quoted_pattern}|[^,]*+)"?,'
    )
    # Fast path: nearly all lines quote at most their first field, and a plain split is 5x as fast.
    first_field, remainder = (
        F.split_part(line, F.lit('"'), F.lit(part)) for part in (2, 3)
    )
    other_fields = F.split(F.substr(remainder, F.lit(2)), ",")
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(
            line.rlike(r'\A"[^"]*+",[^"]*+\z'),
            F.array_prepend(other_fields, first_field),
        )
        .otherwise(
            F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(field_pattern), 1)
        )
    )


def comma_tokens(text: Column) -> Column:
    """Split `text` on commas, trimming each token and dropping blank ones."""
    return F.regexp_extract_all(text, F.lit(r"[^, \t](?:[^,]*[^, \t])?"), 0)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant array of single-line strings, sent to the JVM as a single literal."""
    return F.split(F.lit("\n".join(values)), "\n")


def map_values(text: Column, table: Mapping[str, str]) -> Column:
    """Look up `text` in `table`, returning null if the key is missing."""
    return F.try_element_at(
        F.map_from_arrays(
            string_array_literal(table), string_array_literal(table.values())
        ),
        text,
    )


@dataclass(frozen=True)
class NamingRule:
    """Normalizes a header to a column name: applies the substitutions in order, then lowercases."""

    substitutions: tuple[tuple[str, str], ...]

    def of_column(self, header: Column) -> Column:
        for pattern, replacement in self.substitutions:
            header = F.regexp_replace(header, f"(?U){pattern}", replacement)
        return F.lower(header)

    def of_text(self, header: str) -> str:
        for pattern, replacement in self.substitutions:
            header = re.sub(pattern, replacement, header)
        return header.lower()


_TIME_HEADER_SUBSTITUTION = (r"^(?i:time|date_time)$", "wall_time")

# "Coolant Flow Rate (L/min)" becomes coolant_flow_rate_l_min.
LOGGER_NAMING = NamingRule(
    (
        (r"[-\s/]+", "_"),
        (r"^_+", ""),
        (r"[^A-Za-z0-9_]", ""),
        (r"_+$", ""),
        _TIME_HEADER_SUBSTITUTION,
    )
)
# "PM2.5 CH1" becomes pm2_5_ch1, and "10 min AVG" becomes _10_min_avg.
WEATHER_NAMING = NamingRule(
    (
        (r"[^A-Za-z0-9]+", "_"),
        (r"_$", ""),
        (r"^(?=[0-9])", "_"),
        _TIME_HEADER_SUBSTITUTION,
    )
)
