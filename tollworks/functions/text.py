"""Text column functions: keys, slugs and the cleaning every raw text column needs.

All are built from Spark's native string expressions, so they stay inside whole-stage
code generation; none ships rows to Python.
"""

from __future__ import annotations

import json
import operator
import unicodedata
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_lower(c) -> Column:
    """Lower-cased and trimmed: how segments, plans and statuses are compared."""
    return F.lower(F.trim(_col(c)))


def norm_upper(c) -> Column:
    """Trimmed and upper-cased: how device ids and plates are compared."""
    return F.upper(F.trim(_col(c)))


def matches_any(c, patterns: Iterable[str]) -> Column:
    """Whether a wildcard pattern covers the whole text: ``%`` stands for any run of characters,
    ``_`` for one, and all else, the backslash included, for itself."""
    return reduce(operator.or_, [_col(c).like(p.replace("\\", "\\\\")) for p in patterns], F.lit(False))


def tax_digits(c) -> Column:
    """The tax id with every non-digit removed (NULL stays NULL)."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def tax_key(c) -> Column:
    """Matching key of a tax id: its digits without leading zeros ('' stays '')."""
    return F.regexp_replace(tax_digits(c), r"^0+", "")


def tax_is_person(c) -> Column:
    """A person's tax id has at most 11 digits, counted before leading zeros are dropped."""
    return F.length(tax_digits(c)) <= 11


def _plain_letters() -> dict[str, str]:
    """The ASCII characters that each other character decomposes into, by the Unicode tables."""
    found = {}
    for code in range(0x80, 0x10000):
        decomposed = unicodedata.normalize("NFKD", chr(code))
        if plain := decomposed.encode("ascii", "ignore").decode():
            found[chr(code)] = plain
    return found


_PLAIN = _plain_letters()
_SINGLE = {c: p for c, p in _PLAIN.items() if len(p) == 1}
_SEVERAL = json.dumps({c: p for c, p in _PLAIN.items() if len(p) > 1})


def strip_accents(c) -> Column:
    """Replace characters by the ASCII ones they decompose into (é: e, ﬁ: fi); other non-ASCII ones are dropped."""
    text = F.translate(_col(c), "".join(_SINGLE), "".join(_SINGLE.values()))
    several = F.from_json(F.lit(_SEVERAL), "map<string,string>")
    spelled = F.array_join(F.transform(F.split(text, ""), lambda x: F.coalesce(F.element_at(several, x), x)), "")
    return F.regexp_replace(F.when(text.rlike(r"[^\x00-\x7F]"), spelled).otherwise(text), r"[^\x00-\x7F]", "")


def slugify(c) -> Column:
    """Accents removed, lower case, trimmed, spaces turned into underscores."""
    return F.regexp_replace(F.trim(F.lower(strip_accents(c))), " ", "_")


def blank_to_null(c) -> Column:
    """'' becomes NULL; other values, blanks included, pass unchanged."""
    return F.nullif(_col(c), F.lit(""))


def text_between_first_and_last(c, sep: str = "-") -> Column:
    """The text between the first and the last separator; '' with fewer than two of them."""
    esc = "\\" + sep
    return F.regexp_extract(_col(c), f"^[^{esc}]*{esc}(.*){esc}[^{esc}]*$", 1)
