"""Column functions for titles, words and hashtags.

All of them build JVM expressions (no Python runs per row), so they stay
inside whole-stage code generation or, for the array lambdas, inside the
JVM's interpreted lambda evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words and tokens: only U+0020.
SPACE = " "
# Words that are always dropped from keywords, whatever the stop list says.
ALWAYS_DROPPED = ["", ",", "."]
# What invalid bytes are decoded to.
REPLACEMENT = "\ufffd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(title: Column | str) -> Column:
    """Split on U+0020 the way Java's ``String.split(" ")`` does.

    Trailing empty words are dropped; an empty title gives one empty word and
    a title made only of spaces gives none.  Tabs and line feeds stay inside
    words.
    """
    t = _col(title)
    trimmed = F.rtrim(t)
    return (F.when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, SPACE, -1)))


def strip_terms(word: Column | str, terms: Sequence[str]) -> Column:
    """Delete every occurrence of each term, one pass per term in list order."""
    wanted = [t for t in terms if t]
    if not wanted:
        return _col(word)
    return F.aggregate(F.array(*map(F.lit, wanted)), _col(word), lambda out, term: F.replace(out, term, F.lit("")))


def strip_strong(text: Column | str) -> Column:
    """Remove ``<strong>`` and then ``</strong>`` tags, nothing else."""
    out = F.replace(_col(text), F.lit("<strong>"), F.lit(""))
    return F.replace(out, F.lit("</strong>"), F.lit(""))


def drop_chars(text: Column | str, leading: int = 0, trailing: int = 0) -> Column:
    """Drop characters from both ends; too short a string becomes empty."""
    t = _col(text)
    if leading:
        t = F.substring(t, leading + 1, 1 << 30)
    if trailing:
        t = F.left(t, F.greatest(F.length(t) - trailing, F.lit(0)))
    return t


def post_id(text: Column | str) -> Column:
    """A post id from its text: digits only and above 0, else null."""
    t = _col(text)
    n = F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))
    return F.when(n > 0, n)


def is_id_text(text: Column | str) -> Column:
    """True when the text is a usable post id."""
    return post_id(text).isNotNull()


def tokens(text: Column | str) -> Column:
    """Tokens of a short post: ``text`` split on U+0020, every piece kept."""
    return F.split(_col(text), SPACE, -1)


def is_hashtag(token: Column | str) -> Column:
    """A hashtag is a token that starts with an ASCII ``#``."""
    return _col(token).startswith("#")


def hashtag_word(tag: Column | str) -> Column:
    """The word the index receives for a tag: every ``#`` removed."""
    return F.replace(_col(tag), F.lit("#"), F.lit(""))


def normalise_term(term: Column | str) -> Column:
    """Watch-term form: trimmed of white space, leading ``#`` removed, lower case."""
    t = F.regexp_replace(_col(term), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(t, r"^#+", ""))


def token_match_form(token: Column | str) -> Column:
    """Token form compared with watch terms: lower case, leading ``#`` removed."""
    return F.lower(F.regexp_replace(_col(token), r"^#+", ""))


def count_char(text: Column | str, ch: str) -> Column:
    """Number of occurrences of one character in ``text``."""
    t = _col(text)
    return (F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))).cast("int")
