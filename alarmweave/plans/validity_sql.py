"""DuckDB reference SQL for the link validation queries."""

from alarmweave.shared_sql import (
    CLEAN_ALARMS_CTE,
    LINKS_CTE,
    LINKS_FROM_SETS_CTE,
    RECORDS_CTE,
    head_sets,
)

# Rescores `links` on the holdout rows (ne, bucket) in the `other` CTE.
_REVALIDATION_SQL = """
    other_sets as (
        select ne, list(bucket) as heads
        from (select ne, bucket from other except select ne, bucket + 1 from other)
        group by ne
    )
    select ne_a, ne_b, coef,
        case when a.ne is not null and b.ne is not null
            then len(list_intersect(a.heads, b.heads)) / len(list_distinct(a.heads || b.heads))
        end as check_coef,
        case when check_coef is null then 'untested' when check_coef > 0.4 then 'confirmed' else 'unconfirmed' end
            as verdict
    from links left join other_sets a on a.ne = ne_a left join other_sets b on b.ne = ne_b"""

LINK_NEXT_WEEK_CHECK = f"""
    with {CLEAN_ALARMS_CTE},
    earlier as (select * from kept where event_ts < timestamp '2014-11-10 00:00:00'),
    other as (select * from kept where event_ts >= timestamp '2014-11-10 00:00:00'),
    {head_sets("earlier")}, {LINKS_FROM_SETS_CTE}, {_REVALIDATION_SQL}
"""

LINK_SECOND_SOURCE_CHECK = f"""
    with {LINKS_CTE}, {RECORDS_CTE}, other as (select * from records where is_clean and exact_ts is not null), {_REVALIDATION_SQL}
"""
