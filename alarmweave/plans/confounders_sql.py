"""DuckDB reference SQL for the storm and planned work queries."""

from alarmweave.shared_sql import (
    ANCHOR_TIMESTAMP,
    COMPARABLE_SIZE_CONDITION,
    CLEAN_ALARMS_CTE,
    LINKS_CTE,
    LINKS_FROM_SETS_CTE,
    head_sets,
    scored_pairs_cte,
)

_STORMS_CTE = f"""{CLEAN_ALARMS_CTE}, {head_sets()},
    storms as (
        select bucket, count(*) as n_starting from heads
        group by bucket
        having count(*) >= 10 and 20 * count(*) >= (select count(*) from sets)
    )"""

STORM_BUCKETS = f"""
    with {_STORMS_CTE},
    codes as (select bucket, code, count(distinct ne) as n from kept where code is not null group by all)
    select bucket, {ANCHOR_TIMESTAMP} + to_minutes(10 * bucket::bigint) as start_time, n_starting,
        n_starting / (select count(*) from sets) as element_share, first(code order by n desc, code) as top_code
    from storms left join codes using (bucket)
    group by bucket, n_starting
"""

STORM_FREE_ASSOCIATION = f"""
    with {_STORMS_CTE},
    calm as (select ne, list(bucket) as heads, count(*) as n from heads anti join storms using (bucket) group by ne),
    {scored_pairs_cte(f"x.ne < y.ne and {COMPARABLE_SIZE_CONDITION}", "calm")}
    select x.ne as ne_a, y.ne as ne_b, coef from scored where coef > 0.4
"""

WORK_FREE_ASSOCIATION = f"""
    with {CLEAN_ALARMS_CTE},
    unplanned as (
        select * from kept
        anti join work_windows w on w.eqp_id = kept.eqp_id and starts_at <= event_ts and event_ts < ends_at
    ),
    {head_sets("unplanned")}, {LINKS_FROM_SETS_CTE}
    select * from links
"""

RARITY_WEIGHTED_ASSOCIATION = f"""
    with {LINKS_CTE},
    weighted as (
        select ne, n, bucket, ln(1 + (select count(*) from banded) / count(*) over (partition by bucket)) as weight
        from heads join banded using (ne)
    ),
    totalled as (select *, sum(weight) over (partition by ne) as total from weighted)
    select x.ne as ne_a, y.ne as ne_b, sum(x.weight) / (max(x.total + y.total) - sum(x.weight)) as coef
    from totalled x join totalled y on x.bucket = y.bucket and x.ne < y.ne and {COMPARABLE_SIZE_CONDITION}
    group by all
    having coef > 0.4
"""
