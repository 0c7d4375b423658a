"""Text expressions evaluated inside the JVM, so they stay in whole-stage codegen."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term runs from an ASCII letter or digit to the last ASCII letter or digit before the
# next run of whitespace. Java's \S excludes exactly space, tab, LF, VT, FF and CR, so
# U+00A0 and other Unicode spaces stay inside a term. Matching this on the lowercased
# text equals: split on ASCII whitespace, strip leading and then trailing characters other
# than a-z and 0-9, drop empty pieces.
TERM_PATTERN = r"[a-z0-9](?:\S*[a-z0-9])?"


def extract_terms(text: Column | str) -> Column:
    """The ordered terms of a text, repeats kept, as array<string>."""
    return F.regexp_extract_all(F.lower(F.col(text) if isinstance(text, str) else text), F.lit(TERM_PATTERN), 0)


def decode_utf8(content: Column | str) -> Column:
    """Bytes to text as UTF-8; each maximal ill-formed subsequence becomes one U+FFFD.

    A byte-order mark stays as U+FEFF and line ends are kept.
    """
    c = F.col(content) if isinstance(content, str) else content
    return F.make_valid_utf8(c.cast("string"))


def utf8_bytes(text: Column | str) -> Column:
    """The UTF-8 bytes of a string, as binary."""
    c = F.col(text) if isinstance(text, str) else text
    return c.cast("binary")


def length_line(key: Column | str, n_chars: Column | str) -> Column:
    """The length reporter's line: '<key> has <n> characters', None for a null key."""
    k = F.col(key) if isinstance(key, str) else key
    n = F.col(n_chars) if isinstance(n_chars, str) else n_chars
    return F.concat(F.coalesce(k, F.lit("None")), F.lit(" has "), n.cast("string"), F.lit(" characters"))
