"""Text column expressions: UTF-8 decoding, word splitting, count lines.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamwright.functions.columns import as_col


def decode_utf8(body) -> Column:
    """Bytes -> text, each invalid UTF-8 sequence replaced by U+FFFD.

    Replacement follows the Unicode maximal-subpart rule (a stray ``FF`` gives
    one U+FFFD, a truncated ``E2 82`` gives one).  Valid text is unchanged:
    no trimming, case change or normalization.  Null stays null.
    """
    return F.make_valid_utf8(as_col(body).cast("string"))


def is_valid_utf8(body) -> Column:
    """True when the bytes are a well-formed UTF-8 sequence.

    Truncated sequences, stray continuation bytes, ``FF``, overlong forms and
    encoded surrogates are all invalid.  Empty bytes are valid.
    """
    return F.is_valid_utf8(as_col(body).cast("string"))


def split_words(text) -> Column:
    """Split on the single space U+0020 the way ``String.split(" ")`` does.

    Leading and inner empty words are kept as ``''``; trailing empty words are
    dropped; an empty text gives ``['']`` and a text of only spaces gives
    ``[]``.  Tabs, newlines and carriage returns stay inside words.  Spark's
    ``split`` keeps trailing empties, so they are removed with ``rtrim``
    first; ``rtrim`` strips only U+0020.
    """
    t = as_col(text)
    trimmed = F.rtrim(t)
    return (F.when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def word_count(text) -> Column:
    """Number of words :func:`split_words` gives, without building them all."""
    return F.size(split_words(text))


def count_line(word, count) -> Column:
    """The text line ``(word,count)``: no spaces added, no escaping."""
    return F.concat(F.lit("("), as_col(word), F.lit(","), as_col(count).cast("string"), F.lit(")"))


def second_of(ts) -> Column:
    """A timestamp cut down to its whole UTC second (the batch it falls in)."""
    return F.date_trunc("second", as_col(ts))


def window_start(ts, seconds: int) -> Column:
    """Start of the fixed ``seconds``-long window holding ``ts``.

    Windows are aligned to multiples of ``seconds`` since the Unix epoch (UTC).
    Integer microsecond arithmetic keeps it exact.
    """
    if seconds <= 0:
        raise ValueError("window length must be a positive number of seconds")
    micros = F.unix_micros(as_col(ts))
    width = F.lit(int(seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))
