"""Column expressions: fingerprints and strict text parsers."""

from keelson.functions.fingerprint import fingerprint
from keelson.functions.parse import (
    parse_date,
    parse_float,
    parse_integer,
    parse_to,
    strip_blanks,
)

__all__ = [
    "fingerprint",
    "parse_date",
    "parse_float",
    "parse_integer",
    "parse_to",
    "strip_blanks",
]
