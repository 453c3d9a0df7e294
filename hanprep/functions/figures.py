"""Korean display figures (salaries, revenue, headcount) as integers.

Profile pages show amounts as display text such as ``5,899만원``,
``1조 2,345억 원`` or ``57명``.  An amount is an optional count of 조
(10^12), 억 (10^8) and 만 (10^4), then an optional remainder, then the unit.
Only a complete figure parses; a page cut off mid-figure (``9,9``) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean large-number units and their values, largest first.
UNITS = [("조", 10**12), ("억", 10**8), ("만", 10**4)]
_NUM = r"([0-9]{1,3}(?:,[0-9]{3})*|[0-9]+)"


def amount_pattern(unit: str) -> str:
    parts = "".join(rf"(?:{_NUM}\s*{u}\s*)?" for u, _ in UNITS)
    return rf"^\s*(?=[0-9]){parts}{_NUM}?\s*{unit}\s*$"


def korean_amount(text: Column | str, unit: str) -> Column:
    """The integer value of a display figure ending in ``unit``, else null."""
    text = F.col(text) if isinstance(text, str) else text
    pattern = amount_pattern(unit)
    total = F.lit(0).cast("long")
    groups = [v for _, v in UNITS] + [1]
    for i, value in enumerate(groups, start=1):
        digits = F.regexp_replace(F.regexp_extract(text, pattern, i), ",", "")
        part = F.when(digits == "", F.lit(0)).otherwise(digits.cast("long"))
        total = total + part * F.lit(value)
    return F.when(text.rlike(pattern), total)
