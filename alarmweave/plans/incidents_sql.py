"""DuckDB reference SQL for the incident query."""

from alarmweave.shared_sql import CLEAN_ALARMS_CTE

EQUIPMENT_INCIDENTS = f"""
    with {CLEAN_ALARMS_CTE},
    gaps as (
        select *, date_diff('second', lag(event_ts) over (partition by eqp_id order by event_ts), event_ts) as gap
        from kept
        where eqp_id <> ''
    ),
    numbered as (
        select *, count(*) filter (gap > 600) over (partition by eqp_id order by event_ts) as incident from gaps
    )
    select eqp_id, min(event_ts) as start_time, max(event_ts) as end_time, count(distinct alarm_id) as n_alarms,
        count(distinct ne) as n_elements, first(ne order by event_ts, ne) as first_ne,
        string_agg(distinct object_class, '+' order by object_class) as classes
    from numbered
    group by eqp_id, incident
    having n_elements >= 2
"""
