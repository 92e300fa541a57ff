"""DuckDB reference SQL for the link evidence queries."""

from alarmweave.shared_sql import COMMON_HEADS_CTE, LINKS_CTE

PAIR_EVIDENCE = f"with {COMMON_HEADS_CTE} select * from common_heads"

PAIR_LEAD_LAG = f"""
    with {COMMON_HEADS_CTE}
    select ne_a, ne_b, count_if(time_a < time_b)::int as n_a_first, count_if(time_a > time_b)::int as n_b_first,
        count_if(time_a = time_b)::int as n_tied, median(epoch(time_b) - epoch(time_a)) as median_seconds
    from common_heads
    group by all
"""

PAIR_SIGNIFICANCE = f"""
    with {LINKS_CTE},
    tails as (
        select x.ne as ne_a, y.ne as ne_b, x.n as n_a, y.n as n_b, shared as n_shared,
            unnest(generate_series(shared, least(x.n, y.n))) as k
        from scored
        where coef > 0.4
    )
    select ne_a, ne_b, n_a, n_b, n_shared, n_shared * 2016 / (n_a * n_b) as lift,
        log10(sum(exp(
            lgamma(n_a + 1) - lgamma(k + 1) - lgamma(n_a - k + 1)
            + lgamma(2017 - n_a) - lgamma(n_b - k + 1) - lgamma(2017 - n_a - n_b + k)
            - lgamma(2017) + lgamma(n_b + 1) + lgamma(2017 - n_b)
        ))) as log10_p
    from tails
    group by all
"""

CLASS_PAIR_MATRIX = f"""
    with {LINKS_CTE},
    classes as (select ne, min(object_class) as object_class from kept group by ne)
    select least(p.object_class, q.object_class) as class_a, greatest(p.object_class, q.object_class) as class_b,
        count(*) // 2 as n_links, count(distinct p.ne) as n_elements, avg(coef) as mean_coef, max(coef) as max_coef
    from edges join classes p on p.ne = edges.ne join classes q on q.ne = partner
    group by all
"""

ALARM_SUPPRESSION = f"""
    with {LINKS_CTE},
    judged as (
        select ne, alarm_id, exists (
            select 1 from edges join kept other on other.ne = partner
            where edges.ne = own.ne and other.bucket = own.bucket and other.event_ts < own.event_ts
        ) as is_redundant
        from kept own
        where ne in (select ne from edges)
    )
    select ne, count(distinct alarm_id) as n_alarms, count(distinct alarm_id) filter (is_redundant) as n_redundant,
        n_redundant / n_alarms as redundant_share
    from judged
    group by ne
"""
