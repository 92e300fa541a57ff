"""DuckDB reference SQL for the alarm code time series queries."""

from alarmweave.shared_sql import CLEAN_ALARMS_CTE, PARSED_ALARMS_CTE

REQUESTED_SLOT_CODES = f"""
    with {PARSED_ALARMS_CTE}
    select ne, time_bucket(interval 10 minute, event_ts) as slot_time,
        string_agg(distinct code, '+' order by code) as codes, count(distinct code)::int as n_codes
    from timed
    where code is not null and ne in (select ne_1 from pair_requests union select ne_2 from pair_requests)
    group by all
"""

NE_SLOT_SPINE = f"""
    with {CLEAN_ALARMS_CTE},
    midnights as (select ne, min(event_ts)::date::timestamp as midnight from kept group by ne),
    slots as (
        select ne, step::int as step, midnight + to_minutes(10 * step) as slot_time
        from (select *, unnest(range(1, 145)) as step from midnights)
    )
    select slots.ne, step, slot_time, count(msg_id) as n_rows, string_agg(distinct code, '+' order by code) as codes
    from slots
    left join kept on kept.ne = slots.ne and event_ts >= slot_time and event_ts < slot_time + interval 10 minute
    group by all
"""
