"""DuckDB reference SQL for the association queries."""

from alarmweave.shared_sql import (
    DIRECTED_SIZE_CONDITION,
    COMPARABLE_SIZE_CONDITION,
    CLEAN_ALARMS_CTE,
    ORIENTED_PAIRS_CTE,
    head_sets,
    scored_pairs_cte,
)

_EQUIPMENT_ALARMS_CTE = (
    f"{CLEAN_ALARMS_CTE}, placed as (select * from kept where eqp_id <> '')"
)

NE_ASSOCIATION_PAIRS = (
    f"with {CLEAN_ALARMS_CTE}, {ORIENTED_PAIRS_CTE} select * from oriented"
)

CROSS_EQUIPMENT_PAIRS = f"""
    with {_EQUIPMENT_ALARMS_CTE}, {head_sets("placed", "int_id, eqp_id")}, {scored_pairs_cte(f"x.eqp_id <> y.eqp_id and {DIRECTED_SIZE_CONDITION}")}
    select x.int_id as id1, x.eqp_id as eqp_id1, y.int_id as id2, y.eqp_id as eqp_id2, coef
    from scored
    where coef > 0.4
"""

EQUIPMENT_LEVEL_ASSOCIATION = f"""
    with {_EQUIPMENT_ALARMS_CTE}, {head_sets("placed", "eqp_id")}, {scored_pairs_cte(f"x.eqp_id < y.eqp_id and {COMPARABLE_SIZE_CONDITION}")}
    select x.eqp_id as eqp_a, y.eqp_id as eqp_b, coef from scored where coef > 0.4
"""

LAGGED_ASSOCIATION = f"""
    with {CLEAN_ALARMS_CTE}, {head_sets()}, {scored_pairs_cte(f"x.ne <> y.ne and {COMPARABLE_SIZE_CONDITION}")},
    lagged as (
        select x, y, lag_buckets,
            len(list_intersect(list_transform(x.heads, lambda head: head + lag_buckets), y.heads)) as common
        from (select x, y, unnest([1, 2, 3]) as lag_buckets from scored)
    )
    select x.ne as leader, y.ne as follower, lag_buckets, common / (x.n + y.n - common) as coef
    from lagged
    where coef > 0.4
"""

CONTAINMENT_RULES = f"""
    with {CLEAN_ALARMS_CTE}, {head_sets()}, {scored_pairs_cte("x.ne <> y.ne")}
    select x.ne as ne_if, y.ne as ne_then, x.n as n_if, y.n as n_then, shared as n_shared, shared / x.n as confidence
    from scored
    where 5 * shared >= 4 * x.n
"""
