"""Safe parsing of Python dict literals stored in business attributes.

Attribute cells hold text such as ``{u'garage': False, 'street': None}``.
They are never evaluated.  A cell is parsed only when it matches a small
grammar: braces around comma-separated ``key: value`` pairs, one trailing
comma allowed, keys quoted with ``'`` or ``"`` and an optional ``u`` prefix,
values ``True``, ``False`` or ``None``, white space between any tokens.  A
repeated key keeps its last value, as a Python dict would.  Everything
happens in JVM regular expressions and higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that mean "no value" and are never parsed.
SENTINELS = ["None", "{}"]

_KEY = r"""u?(?:'[^'\\\r\n]*'|"[^"\\\r\n]*")"""
_PAIR = _KEY + r"\s*:\s*(?:True|False|None)"
# Whole-cell grammar of a flat dict literal.
DICT_LITERAL_PATTERN = r"^\s*\{\s*(?:" + _PAIR + r"(?:\s*,\s*" + _PAIR + r")*+\s*,?\s*)?\}\s*$"
# The same grammar for engines whose patterns never backtrack and so have no
# possessive repetition, such as DuckDB's.
DICT_LITERAL_SQL_PATTERN = DICT_LITERAL_PATTERN.replace("*+", "*")
# One key/value pair: group 2 is the key without its quotes, group 3 the value word.
PAIR_PATTERN = r"""u?(['"])((?:(?!\1)[^\\\r\n])*+)\1\s*:\s*(True|False|None)"""


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_dict_literal(c) -> Column:
    """True when the cell matches the flat dict-literal grammar."""
    return _col(c).rlike(DICT_LITERAL_PATTERN)


def is_parse_candidate(c) -> Column:
    """The cell is present and not a sentinel; it removes no rows."""
    v = _col(c)
    return v.isNotNull() & ~v.isin(*SENTINELS)


def is_literal_error(c) -> Column:
    """A present, non-sentinel cell that fails the grammar."""
    v = _col(c)
    return is_parse_candidate(v) & ~F.coalesce(is_dict_literal(v), F.lit(False))


def literal_keys(c) -> Column:
    """Keys of a valid literal in written order (repeats kept); null otherwise."""
    v = _col(c)
    return F.when(is_parse_candidate(v) & is_dict_literal(v),
                  F.regexp_extract_all(v, F.lit(PAIR_PATTERN), 2))


def literal_words(c) -> Column:
    """Value words (``True``/``False``/``None``) aligned with ``literal_keys``."""
    v = _col(c)
    return F.when(is_parse_candidate(v) & is_dict_literal(v),
                  F.regexp_extract_all(v, F.lit(PAIR_PATTERN), 3))


def word_to_boolean(w) -> Column:
    """``True`` -> true, ``False`` -> false, anything else (``None``) -> null."""
    w = _col(w)
    return F.when(w == "True", F.lit(True)).when(w == "False", F.lit(False))


def literal_flag(c, flag: str) -> Column:
    """The value of ``flag`` in a valid literal (its last occurrence), else null."""
    keys, words = literal_keys(c), literal_words(c)
    pos = F.array_position(F.reverse(keys), F.lit(flag))
    return word_to_boolean(F.when(pos > 0, F.element_at(F.reverse(words), pos.cast("int"))))


def parse_dict_literal(c) -> Column:
    """``array<struct<flag string, value boolean>>`` for a valid literal, else null.

    Keys keep their spelling; ``None`` values become null; of repeated keys
    only the last occurrence is kept, in its position.
    """
    keys, words = literal_keys(c), literal_words(c)
    last = F.filter(F.arrays_zip(keys.alias("k"), words.alias("w")),
                    lambda e, i: F.array_position(F.reverse(keys), e["k"])
                    == F.size(keys) - i)
    return F.transform(last, lambda e: F.struct(e["k"].alias("flag"),
                                                word_to_boolean(e["w"]).alias("value")))
