"""DuckDB reference queries for the final results of the streaming jobs."""

from alarmweave.shared_sql import (
    ANCHOR_TIMESTAMP,
    EQUIPMENT_PAIRS_CTE,
    ALARM_RUNS_CTE,
    CLEAN_ALARMS_CTE,
    RECORDS_CTE,
)

STREAM_EXPORT_INGEST = f"""
    with {RECORDS_CTE}
    select ne, bucket, count(distinct record) as n_records, min(exact_ts) as first_time
    from records
    where n_fields >= 175 and is_clean and exact_ts is not null
    group by all
"""

STREAM_ALARM_DEDUPE = f"""
    with {CLEAN_ALARMS_CTE}
    select distinct msg_id, alarm_id, ne, event_ts, bucket,
        floor((epoch_us(received_at) - epoch_us(event_ts)) / 1000000)::bigint as delay_seconds,
        delay_seconds > 600 as is_late
    from kept
"""

STREAM_BUCKET_ACTIVITY = f"""
    with {CLEAN_ALARMS_CTE}
    select time_bucket(interval 10 minute, event_ts) as window_start, object_class,
        count(distinct msg_id) as n_messages, count(distinct ne) as n_elements
    from kept
    group by all
"""

STREAM_STORM_ALERTS = f"""
    with {CLEAN_ALARMS_CTE},
    counts as (select district, bucket, count(distinct ne) as n_elements from kept where district <> '' group by all)
    select own.district, own.bucket, own.n_elements, coalesce(sum(earlier.n_elements), 0)::bigint as n_before
    from counts own
    left join counts earlier on earlier.district = own.district and own.bucket - earlier.bucket between 1 and 6
    group by all
    having own.n_elements >= 5 and own.n_elements > n_before
"""

STREAM_ALARM_RUNS = f"""
    with {ALARM_RUNS_CTE}
    select ne, min(bucket) as head_bucket, max(bucket) as last_bucket, min(event_ts) as first_time,
        max(event_ts) as last_time
    from in_runs
    group by ne, run
"""

STREAM_SLOT_CODES = """
    select int_id || '_' || object_class as ne, left(event_time, -1) || '0' as slot,
        string_agg(distinct standard_alarm_id, '+' order by standard_alarm_id) as codes
    from alarms
    where ne is not null and standard_alarm_id is not null and event_time <> ''
    group by all
"""

STREAM_EQUIPMENT_ASSOCIATION = (
    f"with {CLEAN_ALARMS_CTE}, {EQUIPMENT_PAIRS_CTE} select * from equipment_pairs"
)

STREAM_LOW_HIGH_MATCHES = f"""
    with {CLEAN_ALARMS_CTE}
    select high.msg_id, eqp_id, high.ne, low.msg_id as prior_msg_id, low.ne as prior_ne,
        date_diff('second', low.event_ts, high.event_ts)::int as gap_seconds
    from kept high join kept low using (eqp_id)
    where eqp_id <> '' and high.object_class = '10011' and low.object_class = '706'
        and high.event_ts between low.event_ts and low.event_ts + interval 600 second
    qualify row_number() over (partition by high.msg_id order by low.event_ts desc, low.msg_id desc) = 1
"""

STREAM_WATCHLIST_HITS = f"""
    with {CLEAN_ALARMS_CTE}
    select request_id, a.bucket, min(a.event_ts) as time_1, min(b.event_ts) as time_2
    from pair_requests join kept a on a.ne = ne_1 join kept b on b.ne = ne_2 and b.bucket = a.bucket
    where ne_1 <> ne_2 and {ANCHOR_TIMESTAMP} + to_minutes(10 * a.bucket::bigint) >= start_time
    group by all
"""
