"""Text built from award fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridewise.functions.time import day_basic


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def award_reason(steps_from: str | Column) -> Column:
    """The award reason: '+' then the matched band's lower bound then ' steps'."""
    return F.concat(F.lit("+"), _col(steps_from).cast("string"), F.lit(" steps"))


def cap_state_key(policy_id: str | Column, entity_id: str | Column, day: str | Column) -> Column:
    """Display key of a daily cap state: policy-person-yyyyMMdd; null if an id is null.

    Ids may contain '-', so this is for display only; grouping uses the three
    columns.
    """
    p, e = _col(policy_id), _col(entity_id)
    return F.when(p.isNull() | e.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws("-", p, e, day_basic(day))
    )
