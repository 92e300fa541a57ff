"""DuckDB reference SQL for the per-element queries."""

from alarmweave.shared_sql import DETAIL_COLUMNS, ALARM_RUNS_CTE, CLEAN_ALARMS_CTE

ALARMS_CLEAN_BUCKETED = f"""
    with {CLEAN_ALARMS_CTE}
    select msg_id, ne, eqp_id || '_' || eqp_object_class as eqp, bucket,
        ((dayofyear(event_ts) - 307) * 144 + hour(event_ts) * 6 + minute(event_ts) // 10)::int as legacy_bucket,
        object_class in ('706', '10011') as is_low_high
    from kept
"""

NE_ALARM_RUNS = f"""
    with {ALARM_RUNS_CTE}
    select ne, min(bucket) as head_bucket, max(bucket) as last_bucket,
        row_number() over (partition by ne order by run)::int as run_no,
        min(event_ts) as first_time, max(event_ts) as last_time, count(*) as n_rows,
        count(*) over (partition by ne) between 11 and 49 as in_band
    from in_runs
    group by ne, run
"""

NE_ALARM_DICTIONARY = f"""
    with {CLEAN_ALARMS_CTE}
    select ne, row_number() over (partition by ne order by event_ts, msg_id) as entry_no,
        count(*) over (partition by ne) as n_entries, {DETAIL_COLUMNS}
    from kept
"""

NOISIEST_ELEMENTS = f"""
    with {CLEAN_ALARMS_CTE},
    daily as (
        select event_ts::date as event_date, ne, count(distinct alarm_id) as n_alarms,
            count(distinct bucket)::int as n_buckets
        from kept
        group by all
    )
    select event_date, row_number() over (partition by event_date order by n_alarms desc, ne)::int as place,
        ne, n_alarms, n_buckets, n_alarms / sum(n_alarms) over (partition by event_date) as day_share
    from daily
    qualify place <= 20
"""
