"""Reading Python literal text (flat dicts and lists of strings) as data.

Event payloads and channel lists arrive as the text of Python literals, such
as ``{'offer id': 'a1', 'reward': None,}`` or ``["web", 'email']``. They are
never evaluated as code. Instead, Java regular expressions run inside the JVM:
one pattern checks that the whole text is a well-formed flat literal, another
walks its ``key: value`` pairs left to right. String tokens are matched
atomically, so quotes, commas or colons inside a string cannot be mistaken
for structure.

Accepted tokens: single- or double-quoted strings with backslash escapes,
Python numbers (sign, underscores, exponent, ``5.`` and ``.5``), ``None``,
``True`` and ``False``. A trailing comma is allowed. Values may also be lists,
tuples, dicts or sets, up to three deep; they are passed over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# String literal, either quote style; the unrolled loop keeps the Java regex
# engine iterative on long strings.
_SQ = r"'[^'\\\n]*+(?:\\.[^'\\\n]*+)*+'"
_DQ = r'"[^"\\\n]*+(?:\\.[^"\\\n]*+)*+"'
STRING_RE = f"(?:{_SQ}|{_DQ})"
_DIGITS = r"\d(?:_?\d)*+"
NUMBER_RE = rf"[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
# Inside dicts, strings may be marked as text, bytes or raw.
_SCALAR = rf"(?:(?:[uU]|[bB]?[rR]?|[rR][bB]){STRING_RE}|{NUMBER_RE}|None|True|False)"
_NESTED = _SCALAR
for _ in range(3):
    _NESTED = rf"(?:{_SCALAR}|[\[({{](?:{_NESTED}|[\s,:])*+[\])}}])"
_PAIR = rf"{_SCALAR}\s*+:\s*+{_NESTED}"

#: Whole text is one flat dict literal.
DICT_RE = rf"^\s*+\{{\s*+(?:{_PAIR}(?:\s*+,\s*+{_PAIR})*+\s*+,?)?\s*+\}}\s*+$"
#: One ``key: value`` pair, key in group 1 and value in group 2.
PAIR_RE = rf"({_SCALAR})\s*+:\s*+({_SCALAR})"
#: Whole text is one list literal of strings.
STRING_LIST_RE = rf"^\s*+\[\s*+(?:{STRING_RE}(?:\s*+,\s*+{STRING_RE})*+\s*+,?)?\s*+\]\s*+$"


def _is_string_token(token: Column) -> Column:
    return F.substring(token, 1, 1).isin("'", '"')


def unquote(token: Column) -> Column:
    """Value of a string-literal token; NULL for any other token."""
    body = F.substring(token, F.lit(2), F.length(token) - 2)
    unescaped = F.when(F.instr(body, "\\") > 0, F.regexp_replace(body, r"\\(.)", "$1")).otherwise(body)
    return F.when(_is_string_token(token), unescaped)


def is_dict_literal(text: Column) -> Column:
    """True when ``text`` is a readable flat dict literal; false for NULL."""
    return F.coalesce(text.rlike(DICT_RE), F.lit(False))


def _key_prefix(key: str) -> str:
    # Walks whole pairs from the opening brace to the key, so a key-like text
    # inside a string value is never taken for a key. The group is atomic: it ends at the
    # last entry of the key, whatever its value is.
    return rf"(?>^\s*+\{{(?:\s*+{_PAIR}\s*+,)*\s*+[uU]?(?:'{key}'|\"{key}\")\s*+:\s*+)"


def string_entry(text: Column, key: str) -> Column:
    """Text of the ``key`` entry of a flat dict literal when that entry is a
    string, else ''. When a key repeats, its last entry counts.

    Escaped quotes and backslashes are read; other escapes, such as those of
    line breaks, are kept as written. ``key`` must be plain text without quotes
    or backslashes."""
    pattern = _key_prefix(key) + r"""[uU]?(['"])((?:[^'"\\\n]++|\\.|(?!\1)['"])*+)\1"""
    return F.regexp_replace(F.regexp_extract(text, pattern, 2), r"""\\(['"\\])""", "$1")


def number_entry(text: Column, key: str) -> Column:
    """Number held by the ``key`` entry of a flat dict literal: a numeric
    literal or numeric text; NULL for anything else or a missing key. When a
    key repeats, its last entry counts."""
    token = F.regexp_extract(text, _key_prefix(key) + f"({_SCALAR})", 1)
    text = F.regexp_replace(token, r"""^['"]|['"]$""", "")
    return F.when(text.rlike(rf"^\s*{NUMBER_RE}\s*$"), F.replace(text, F.lit("_"), F.lit("")).try_cast("double"))


def string_list(text: Column) -> Column:
    """Distinct strings of a list literal of strings, in first-seen order;
    NULL when the text is NULL or not such a list."""
    items = F.transform(F.regexp_extract_all(text, F.lit(STRING_RE), F.lit(0)), unquote)
    return F.when(text.rlike(STRING_LIST_RE), F.array_distinct(items))
