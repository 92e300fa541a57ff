"""DuckDB reference queries for the expected final contents of the stores."""

from alarmweave.shared_sql import (
    COMPARABLE_SIZE_CONDITION,
    CLEAN_ALARMS_CTE,
    RECORDS_CTE,
    head_sets,
    scored_pairs_cte,
)

EXPORT_REDELIVERY_MERGE = f"""
    with {RECORDS_CTE}
    select file_name, record_no, file_id, int_id, object_class, event_time, standard_alarm_id
    from records
    qualify rank() over (partition by file_name order by delivered_at desc, file_id desc) = 1
"""

ALARM_LATEST_UPSERT = """
    select alarm_id, msg_id, received_at, min(received_at) over (partition by alarm_id) as first_received_at,
        int_id, object_class, event_time, clear_time, severity, standard_alarm_id
    from alarms
    qualify row_number() over (partition by alarm_id order by received_at desc, msg_id desc) = 1
"""

BUCKET_STORE_MERGE = f"""
    with {CLEAN_ALARMS_CTE}, {head_sets()}
    select ne, bucket, heads.ne is not null as is_head, min(received_at) as first_received_at
    from kept left join heads using (ne, bucket)
    group by all
"""

ASSOCIATION_DAILY_REFRESH = f"""
    with {CLEAN_ALARMS_CTE},
    states as (
        select 'old' as state, ne, bucket from kept where received_at < timestamp '2014-11-16 00:00:00'
        union all
        select 'new', ne, bucket from kept
    ),
    {head_sets("states", "state, ne")},
    {scored_pairs_cte(f"x.state = y.state and x.ne < y.ne and {COMPARABLE_SIZE_CONDITION}")},
    compared as (
        select x.ne as ne_a, y.ne as ne_b, max(coef) filter (x.state = 'old') as old_coef,
            max(coef) filter (x.state = 'new') as new_coef
        from scored
        where coef > 0.4
        group by all
    )
    select ne_a, ne_b,
        case when old_coef is null then 'insert' when new_coef is null then 'delete' else 'update' end as change_type,
        old_coef, new_coef
    from compared
    where old_coef is distinct from new_coef
"""

DAILY_ASSOCIATION_PAIRS = f"""
    with {CLEAN_ALARMS_CTE},
    dated as (select event_ts::date as event_date, ne, bucket from kept),
    {head_sets("dated", "event_date, ne")},
    {scored_pairs_cte(f"x.event_date = y.event_date and x.ne < y.ne and {COMPARABLE_SIZE_CONDITION}")}
    select x.event_date as event_date, x.ne as ne_a, y.ne as ne_b, coef from scored where coef > 0.4
"""

HISTORY_RETENTION_JOB = f"""
    with {CLEAN_ALARMS_CTE},
    stored as (
        select ne, bucket, bucket >= 1008 as remains,
            lag(bucket) over (partition by ne order by bucket) is distinct from bucket - 1 as was_head
        from (select distinct ne, bucket from kept)
    )
    select ne, count(*) filter (not remains) as n_expired, count(*) filter (remains) as n_remaining,
        count(*) filter (was_head) as heads_before,
        count(*) filter (remains and (was_head or bucket = 1008)) as heads_after,
        heads_after between 11 and 49 as in_band
    from stored
    group by ne
"""
