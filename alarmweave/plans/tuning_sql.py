"""DuckDB reference SQL for the tuning reports."""

from alarmweave.shared_sql import (
    COMPARABLE_SIZE_CONDITION,
    CLEAN_ALARMS_CTE,
    LINKS_CTE,
    bucket,
    head_sets,
    scored_pairs_cte,
)

SIZE_BAND_COVERAGE = f"""
    with {CLEAN_ALARMS_CTE}, {head_sets()},
    elements as (
        select ne, object_class, count(*) as n_rows, count(distinct bucket) as n_buckets from kept group by all
    )
    select object_class, case when n <= 10 then 'below' when n < 50 then 'inside' else 'above' end as band,
        count(*) as n_elements, sum(n_rows)::bigint as n_rows, sum(n_buckets)::bigint as n_buckets,
        sum(n)::bigint as n_heads
    from elements join sets using (ne)
    group by all
"""

THRESHOLD_SWEEP = f"""
    with {LINKS_CTE},
    link_ends as (select unnest([x.ne, y.ne]) as ne, shared, x.n + y.n - shared as either from scored where shared > 0)
    select threshold_pct::int as threshold_pct, count(ne) // 2 as n_links, count(distinct ne) as n_elements
    from range(30, 100, 10) as thresholds(threshold_pct)
    left join link_ends on 100 * shared > threshold_pct * either
    group by all
"""

BUCKET_WIDTH_SWEEP = f"""
    with {CLEAN_ALARMS_CTE},
    widths as (select unnest([5, 10, 20, 30, 60]) as width),
    rebucketed as (
        select ne, width, {bucket("event_ts", "width")} as bucket
        from (select ne, event_ts, unnest([5, 10, 20, 30, 60]) as width from kept)
    ),
    {head_sets("rebucketed", "width, ne")},
    {scored_pairs_cte(f"x.width = y.width and x.ne < y.ne and {COMPARABLE_SIZE_CONDITION}")},
    links as (select x.width as width, [x.ne, y.ne] as pair, coef from scored where coef > 0.4)
    select width as width_minutes, (select count(*) from banded where banded.width = widths.width) as n_banded,
        count(pair) as n_links, count(*) filter (pair in (select pair from links where width = 10)) as n_also_at_10,
        avg(coef) as mean_coef
    from widths left join links using (width)
    group by width
"""

SLIDING_WEEK_STABILITY = f"""
    with {CLEAN_ALARMS_CTE},
    windowed as (select ne, bucket, event_ts::date - unnest([0, 1, 2, 3, 4, 5, 6]) as first_day from kept),
    {head_sets("windowed", "first_day, ne")},
    {scored_pairs_cte(f"x.first_day = y.first_day and x.ne < y.ne and {COMPARABLE_SIZE_CONDITION}")}
    select x.ne as ne_a, y.ne as ne_b, count(*)::int as n_windows, min(x.first_day) as first_start,
        max(x.first_day) as last_start, min(coef) as min_coef, max(coef) as max_coef
    from scored
    where coef > 0.4
    group by all
"""

REVIEWED_PAIR_ACCURACY = f"""
    with {LINKS_CTE},
    judged as (
        select same_cause, coef is not null as linked
        from pair_reviews left join edges on ne = ne_a and partner = ne_b
        where same_cause is not null
    )
    select count(*) filter (linked and same_cause) as true_pos,
        count(*) filter (linked and not same_cause) as false_pos,
        count(*) filter (not linked and same_cause) as false_neg,
        count(*) filter (not linked and not same_cause) as true_neg,
        true_pos / nullif(true_pos + false_pos, 0) as link_precision,
        true_pos / nullif(true_pos + false_neg, 0) as link_recall
    from judged
"""
