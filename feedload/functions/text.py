"""Text clean-up rules for feed codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a route code: space, tab and no-break space.
ROUTE_PAD = " \t\u00a0"


def normal_route(code: Column) -> Column:
    """Normal form of a route code: surrounding spaces, tabs and no-break spaces removed, upper case."""
    pad = "[" + ROUTE_PAD + "]"
    return F.upper(F.regexp_replace(code, f"^{pad}+|{pad}+$", ""))
