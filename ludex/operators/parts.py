"""How many parts to deal rows out to when each of them then becomes many.

By default a shuffle has as many parts as the session says, whatever is made of
the rows behind it.  Where every row becomes ten, such parts fill a task's
memory and spill to disk.
"""

from __future__ import annotations

#: Rows of one part: ten or so made of each take about 100 MB to sort or count.
ROWS_PER_PART = 50_000


def parts_of(rows: int) -> int:
    """The number of parts for ``rows`` rows, at least one."""
    return max(1, -(-rows // ROWS_PER_PART))
