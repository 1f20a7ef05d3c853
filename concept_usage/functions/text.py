"""Text expressions: case- and padding-insensitive keys, escaping, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: ColumnOrName) -> Column:
    """Comparison key that ignores letter case and trailing spaces.

    Medical-record databases usually compare text under a case-insensitive
    collation that also ignores trailing padding, so ``'EN'`` and ``'en '``
    equal ``'en'``.  Accents and inner spaces stay significant.
    """
    return F.upper(F.rtrim(_col(c)))


def escape_separators(c: ColumnOrName) -> Column:
    """Put a backslash before every ``,`` and ``:``; NULL stays NULL.

    Existing backslashes are left as they are.
    """
    return F.replace(F.replace(_col(c), F.lit(","), F.lit("\\,")), F.lit(":"), F.lit("\\:"))


def mapping_token(source_name: ColumnOrName, code: ColumnOrName, escape: bool = False) -> Column:
    """The ``source:code`` token of one link to an external terminology.

    NULL when either part is NULL (``concat`` propagates NULL, unlike
    ``concat_ws``).  With ``escape`` the separators inside both parts are
    escaped first, so tokens split unambiguously.
    """
    name, value = _col(source_name), _col(code)
    if escape:
        name, value = escape_separators(name), escape_separators(value)
    return F.concat(name, F.lit(":"), value)


def name_words(c: ColumnOrName) -> Column:
    """The distinct words of a name in lower case and code-point order, joined by spaces.

    A word is a run of letters, combining marks and digits.  Names with the
    same words therefore agree whatever their word order and punctuation;
    accents stay significant.  Empty for a name without words.
    """
    words = F.regexp_extract_all(F.lower(_col(c)), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))
    return F.array_join(F.array_sort(F.array_distinct(words)), " ")
