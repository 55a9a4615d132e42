"""Small building blocks for the other column functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    contains,
    conv,
    explode,
    lit,
    lpad,
    named_struct,
    regexp_extract_all,
    sha2,
    substr,
    transform,
    unhex,
    when,
)

ColumnFunction = Callable[[Column], Column]

REPLACEMENT_CHARACTER = "\ufffd"


def let(value: Column, body: ColumnFunction) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` refers to it.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches, so a chain of steps that
    each use their input twice would otherwise do exponential work.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that the optimizer cannot inline into later filters and projections."""
    return explode(array(value))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash of ``text``, for use as a join key that is cheap to shuffle."""
    return unhex(sha2(text, 256))


def record(**fields: Column) -> Column:
    """Build a struct with the given fields."""
    return named_struct(
        *(part for name, field in fields.items() for part in (lit(name), field))
    )


def rewrite_if_contains(
    text: Column, marker: str | bytes, rewrite: ColumnFunction
) -> Column:
    """Apply an expensive ``rewrite`` only if ``text`` contains ``marker``; otherwise return it unchanged."""
    cast_type = "binary" if isinstance(marker, bytes) else "string"
    return let(
        text,
        lambda bound: when(
            contains(bound.cast(cast_type), lit(marker)), rewrite(bound)
        ).otherwise(bound),
    )


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches of ``pattern``, left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def substring_from(text: Column, start: Column | int) -> Column:
    """Return the substring of ``text`` from the 1-based position ``start`` to the end."""
    return substr(text, lit(start))


def parse_hex(digits: Column) -> Column:
    """Parse hexadecimal ``digits`` as an int, or return null if the value exceeds the six digits of a code point."""
    return when(digits.rlike("^0*+.{0,6}$"), conv(digits, 16, 10).cast("int"))


def code_point_to_char(code_point: Column) -> Column:
    """Convert a code point to its character. Nulls, surrogates and values outside the Unicode range become U+FFFD."""

    def decode(value: Column) -> Column:
        is_valid = value.between(0, 0x10FFFF) & ~value.between(0xD800, 0xDFFF)
        # The decoder consumes one byte order mark, so prepend one to preserve an input of U+FEFF.
        utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(value), 8, "0")))
        return when(is_valid, F.decode(utf32, "UTF-32")).otherwise(
            REPLACEMENT_CHARACTER
        )

    return let(code_point, decode)
