"""DuckDB reference SQL for the export queries."""

from alarmweave.shared_sql import RECORDS_CTE

EXPORT_RECORD_SPLIT = f"""
    with {RECORDS_CTE}
    select file_id, record_no, n_fields, length(record)::int as n_chars, contains(record, chr(10)) as has_newline,
        is_closed or record_no < n_in_file as is_terminated
    from records
"""

EXPORT_FIELD_PROFILE = f"""
    with {RECORDS_CTE},
    fields as (select generate_subscripts(f, 1)::int - 1 as field_no, unnest(f) as value from records),
    counted as (select field_no, nullif(value, '') as value, count(*) as n from fields group by all)
    select field_no, sum(n)::bigint as n_records, sum(if(value is null, 0, n))::bigint as n_filled,
        count(value) as n_distinct, coalesce(max(length(value)), 0)::int as max_chars,
        first(value order by n desc, value) filter (value is not null) as top_value
    from counted
    group by field_no
"""

EXPORT_QUARANTINE = f"""
    with {RECORDS_CTE}
    select file_id, record_no,
        case
            when n_fields < 175 then 'too_short'
            when contains(int_id, 'E') then 'mangled_id'
            when object_class = '150111' then 'excluded_class'
            when length(event_time) <> 19 then 'time_length'
            when exact_ts is null then 'invalid_time'
        end as reason,
        record as record_text
    from records
    where reason is not null
"""

EXPORT_TABLE_LOAD = f"""
    with {RECORDS_CTE}
    select file_id, record_no, exact_ts::date as event_date, exact_ts as event_ts,
        nullif(int_id, '') as int_id, nullif(object_class, '') as object_class,
        nullif(clear_time, '') as clear_time, nullif(severity, '') as severity,
        nullif(alarm_type, '') as alarm_type, nullif(title, '') as title, nullif(alarm_text, '') as alarm_text,
        nullif(maker, '') as maker, nullif(standard_name, '') as standard_name,
        nullif(standard_alarm_id, '') as standard_alarm_id, nullif(eqp_id, '') as eqp_id,
        nullif(eqp_object_class, '') as eqp_object_class, nullif(district, '') as district,
        nullif(site, '') as site, nullif(ne_name, '') as ne_name
    from records
    where n_fields >= 175 and exact_ts is not null
"""
