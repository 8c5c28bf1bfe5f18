"""Number columns: field splitting, strict and lenient parsing, formatting.

A flow record's value is ASCII numbers joined by ``;``.  A field counts as a
number when, after removing surrounding characters up to U+0020 (what Java's
``String.trim`` removes), it is an optionally signed decimal with optional
fraction and exponent, ``NaN`` or ``Infinity``.  Everything is a built-in
expression: the regular expression decides, then Spark's cast (which reads
decimals with Java's correctly rounded parser) converts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamwright.functions.columns import as_col

# Characters Java's String.trim removes: everything from U+0000 to U+0020.
_TRIM_CHARS = "".join(chr(c) for c in range(0x21))
# The accepted number forms after trimming.
NUMBER_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# Records of these characters only, nearly all, hold no form that Spark's cast reads differently.
# Every character is named, as Java looks single ones up in a table and tests ranges one by one.
_PLAIN_PATTERN = r"\A[0123456789.;eE+-]*\z"


def split_fields(value) -> Column:
    """Split on ``;`` as ``String.split(";")`` does.

    Leading and inner empty fields are kept, all trailing empty fields are
    dropped, a value of only ``;`` gives no field and ``''`` gives ``['']``.
    """
    v = as_col(value)
    stripped = F.regexp_replace(v, r";+\z", "")
    return (F.when(v == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, ";")))


def non_empty_fields(value) -> Column:
    """The ``;``-separated fields that are not exactly ``''``; blanks stay."""
    return F.filter(F.split(as_col(value), ";"), lambda f: f != F.lit(""))


def trim_java(token) -> Column:
    """Remove leading and trailing characters U+0000..U+0020."""
    return F.trim(as_col(token), F.lit(_TRIM_CHARS))


def is_number(token) -> Column:
    """True when the field parses as a number (null token gives null)."""
    return trim_java(token).rlike(NUMBER_PATTERN)


def _parse_trimmed(t: Column) -> Column:
    """Parse an already-validated, trimmed field to a double.

    The cast reads decimals, ``NaN`` and signed ``Infinity``; the one valid
    form it does not read is a signed ``NaN``, which is NaN.
    """
    return F.coalesce(t.try_cast("double"), F.lit(float("nan")))


def parse_number(token) -> Column:
    """Lenient parse: the number, or null when the field is not one."""
    t = trim_java(token)
    return F.when(t.rlike(NUMBER_PATTERN), _parse_trimmed(t))


def parse_number_strict(token) -> Column:
    """Strict parse: a field that is not a number fails the whole job.

    Built from ``raise_error`` so it fails whatever the session's ANSI setting.
    """
    t = trim_java(token)
    return (F.when(t.rlike(NUMBER_PATTERN), _parse_trimmed(t))
            .otherwise(F.raise_error(F.concat(F.lit("not a number: '"),
                                              F.coalesce(as_col(token), F.lit("null")),
                                              F.lit("'")))))


def _parse_fields(value, fields: Column) -> Column:
    """The numbers of ``fields``, split from ``value``: in one cast where that gives the same."""
    return (F.when(as_col(value).rlike(_PLAIN_PATTERN), fields.try_cast("array<double>"))
            .otherwise(F.transform(fields, parse_number)))


def parse_values(value) -> Column:
    """A record's numbers: non-empty fields, non-numbers null in their slot."""
    return _parse_fields(value, F.array_remove(F.split(as_col(value), ";"), ""))


def count_values(value) -> Column:
    """How many numbers :func:`parse_values` gives, without parsing them."""
    v, mark = as_col(value), F.lit(";")
    no_empty_field = ~F.startswith(v, mark) & ~F.endswith(v, mark) & ~F.contains(v, F.lit(";;")) & (v != "")
    return (F.when(no_empty_field, F.octet_length(v) - F.octet_length(F.replace(v, mark, F.lit(""))) + 1)
            .otherwise(F.size(F.array_remove(F.split(v, ";"), ""))))


def parse_every_field(value) -> Column:
    """The number of each ``;``-separated field, null for one that is empty or not a number."""
    return _parse_fields(value, F.split(as_col(value), ";"))


def _digits(x: Column, digits: int) -> Column:
    return F.format_string(f"%.{digits - 1}e", x)


def _rounded(x: Column, digits: int) -> Column:
    """``x`` with so many significant digits, as Java writes numbers, without trailing zeros."""
    text = _digits(x, digits)
    short = lambda number: F.regexp_replace(number, r"(\.\d+?)0+$", "$1")
    scientific = F.concat(short(F.substring_index(text, "e", 1)), F.lit("E"), F.substring_index(text, "e", -1).cast("int").cast("string"))
    return F.when((F.abs(x) >= 1e-3) & (F.abs(x) < 1e7), short(text.cast("decimal(38,20)").cast("string"))).otherwise(scientific)


# A number whose text is no longer has no shorter one.
SHORT_DIGITS = 16


def format_double(x) -> Column:
    """A double as its shortest decimal in Java's notation: ``12.0``, ``-102.5``, ``1.77241044E9``.

    Plain notation with at least one fraction digit when 1e-3 <= |x| < 1e7,
    otherwise mantissa, ``E`` and exponent; ``NaN``, ``Infinity`` and
    ``-Infinity`` spelled out; both zeros are ``0.0``.  Spark's cast gives
    this for nearly all numbers, but writes some with digits that are not
    needed (``1.9999999999999998E23``); long ones are therefore tried with 15
    and 16 digits, and the first that reads back as the same number is taken.
    """
    x = as_col(x)
    plain = x.cast("string")
    shorter = lambda digits: F.when(_digits(x, digits).try_cast("double") == x, _rounded(x, digits))
    long = (F.length(plain) > SHORT_DIGITS) & (F.abs(x) < float("inf"))
    return F.when(x == 0, F.lit("0.0")).when(long, F.coalesce(shorter(15), shorter(16), plain)).otherwise(plain)


def join_doubles(numbers: list[Column]) -> Column:
    """The numbers as :func:`format_double` writes them, joined by ``;``; nulls are skipped.

    Spark's cast writes all of them at once; only a row with a long number is
    looked at number by number.
    """
    plain = F.concat_ws(";", *[F.when(x == 0, F.lit("0.0")).otherwise(x.cast("string")) for x in numbers])
    return (F.when(plain.rlike(f"[^;]{{{SHORT_DIGITS + 1}}}"), F.array_join(F.transform(F.array(*numbers), format_double), ";"))
            .otherwise(plain))
