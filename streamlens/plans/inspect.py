"""Physical-plan inspection, used to prove join strategies and pushdown.

The rows a broadcast, sort-merge or bucketed join returns are the same as any
inner join's; only the executed plan shows which strategy ran. These helpers
read the plan text that ``explain`` prints.
"""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrame


def physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """The plan text that ``df.explain(mode)`` prints."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def count_nodes(plan: str, name: str) -> int:
    """Occurrences of an operator name in the node list of a formatted plan."""
    return sum(1 for line in plan.splitlines()
               if line.lstrip("+-:* ").startswith(name) and "(" in line)


def uses(plan: str, name: str) -> bool:
    """Whether any operator line mentions ``name``."""
    return count_nodes(plan, name) > 0
