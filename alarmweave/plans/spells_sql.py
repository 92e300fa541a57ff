"""DuckDB reference SQL for the active alarm time queries."""

from alarmweave.shared_sql import CLEAN_ALARMS_CTE, parse_timestamp_sql


def _active_intervals_cte(keys: str) -> str:
    """Build the ``spells`` CTE (keys, first_second, last_second) from a running count of open alarms."""
    return f"""{CLEAN_ALARMS_CTE},
    steps as (
        select {keys}, unnest([event_ts, clear_ts]) as moment, unnest([1, -1]) as step
        from (select *, {parse_timestamp_sql("clear_time")} as clear_ts from kept)
        where clear_ts > event_ts
    ),
    levels as (
        select {keys}, moment, sum(sum(step)) over (partition by {keys} order by moment) as n_open
        from steps
        group by {keys}, moment
    ),
    spells as (
        select {keys}, epoch(min(moment))::bigint as first_second, epoch(max(moment))::bigint as last_second
        from (select *, count_if(n_open = 0) over (partition by {keys} order by moment desc) as spell from levels)
        group by {keys}, spell
    )"""


ACTIVE_TIME_ASSOCIATION = f"""
    with {_active_intervals_cte("eqp_id, ne")},
    members as (
        select *, sum(last_second - first_second) over (partition by eqp_id, ne) as total
        from spells
        where eqp_id <> ''
        qualify count(*) over (partition by eqp_id, ne) > 10
    )
    select x.eqp_id, x.ne as ne_a, y.ne as ne_b,
        sum(least(x.last_second, y.last_second) - greatest(x.first_second, y.first_second))::bigint as both_seconds,
        (max(x.total + y.total) - both_seconds)::bigint as either_seconds, both_seconds / either_seconds as coef
    from members x
    join members y
        on x.eqp_id = y.eqp_id and x.ne < y.ne and x.first_second < y.last_second and y.first_second < x.last_second
    group by x.eqp_id, x.ne, y.ne
    having coef > 0.4
"""

ELEMENT_TIME_IN_ALARM = f"""
    with {_active_intervals_cte("ne")},
    measured as (
        select ne, last_second - first_second as seconds,
            first_second - lag(last_second) over (partition by ne order by first_second) as quiet_seconds
        from spells
    )
    select ne, count(*) as n_spells, sum(seconds)::bigint as alarm_seconds, avg(seconds) as mean_spell_seconds,
        max(seconds) as longest_spell_seconds, avg(quiet_seconds) as mean_quiet_seconds
    from measured
    group by ne
"""
