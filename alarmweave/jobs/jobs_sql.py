"""DuckDB reference queries for the export jobs' results."""

from alarmweave.shared_sql import (
    COMPARABLE_SIZE_CONDITION,
    DETAIL_COLUMNS,
    EQUIPMENT_PAIRS_CTE,
    ORIENTED_PAIRS_CTE,
    RECORDS_CTE,
    head_sets,
    scored_pairs_cte,
)

_OWNERS_CTE = f"""{RECORDS_CTE},
    kept as (select * from records where n_fields >= 175 and is_clean and leading_ts is not null),
    {ORIENTED_PAIRS_CTE},
    owners as (select distinct ne_left as ne, coef from oriented)"""

NE_ASSOCIATION_JOB = f"with {_OWNERS_CTE} select ne, coef, {DETAIL_COLUMNS} from owners join kept using (ne)"

ASSOCIATION_STAGE_COUNTS = f"""
    with {_OWNERS_CTE}
    select 'raw' as stage, count(*) as n from records
    union all select 'clean', count(*) from kept
    union all select 'elements', count(distinct ne) from kept
    union all select 'banded', count(*) from banded
    union all select 'pairs', count(*) from oriented
    union all select 'owners', count(*) from owners
"""

EQUIPMENT_ASSOCIATION_JOB = f"""
    with {RECORDS_CTE},
    kept as (select * from records where n_fields >= 154 and is_clean and leading_ts is not null),
    {EQUIPMENT_PAIRS_CTE}
    select * from equipment_pairs
"""

LOW_HIGH_ASSOCIATION_JOB = f"""
    with {RECORDS_CTE},
    kept as (
        select *, eqp_id || '_' || eqp_object_class as eqp from records
        where n_fields >= 155 and is_clean and object_class in ('706', '10011') and exact_ts is not null
    ),
    {head_sets(keys="eqp, ne, object_class")},
    {scored_pairs_cte(f"x.eqp = y.eqp and x.ne < y.ne and {COMPARABLE_SIZE_CONDITION}")},
    classes as (select distinct x.eqp as eqp, unnest([x.object_class, y.object_class]) as class from scored),
    labels as (select eqp, eqp || '+' || string_agg(class, '+' order by class) as label from classes group by eqp)
    select eqp, label, x.ne as ne_a, y.ne as ne_b, coef from scored join labels on eqp = x.eqp
"""

NE_SLOT_CODES_JOB = f"""
    with {RECORDS_CTE}
    select ne, left(event_time, -1) || '0' as slot,
        string_agg(distinct standard_alarm_id, '+' order by standard_alarm_id) as codes
    from records
    where n_fields >= 135 and event_time <> ''
    group by all
"""

PAIR_TIMELINE_JOB = f"""
    with {RECORDS_CTE},
    usable as (select ne, exact_ts, standard_alarm_id as code from records where standard_alarm_id <> ''),
    slots as (
        select request_id, step::int as step, start_time + to_minutes(10 * step) as slot_time,
            unnest([1, 2]) as side, unnest([ne_1, ne_2]) as ne
        from (select *, unnest(range(1, 145)) as step from pair_requests where start_time is not null)
    )
    select request_id, step, slot_time,
        string_agg(distinct code, '+' order by code) filter (side = 1) as codes_1,
        string_agg(distinct code, '+' order by code) filter (side = 2) as codes_2
    from slots
    left join usable on usable.ne = slots.ne and exact_ts >= slot_time and exact_ts < slot_time + interval 10 minute
    group by all
"""

ALL_JOBS_RESUMABLE_RUN = f"""
    with {RECORDS_CTE},
    jobs as (
        select 'ne_association' as job, count(*) as n_kept, count(distinct (int_id, object_class)) as n_members
        from records where n_fields >= 175 and is_clean and leading_ts is not null
        union all
        select 'equipment_association', count(*), count(distinct (int_id, eqp_id))
        from records where n_fields >= 154 and is_clean and leading_ts is not null
        union all
        select 'low_high_association', count(*), count(distinct (int_id, object_class, eqp_id, eqp_object_class))
        from records where n_fields >= 155 and is_clean and exact_ts is not null and object_class in ('706', '10011')
        union all
        select 'ne_slot_codes', count(*), count(distinct (int_id, object_class))
        from records where n_fields >= 135 and event_time <> ''
    )
    select job, (select count(*) from records) as n_records, n_kept, n_members from jobs
"""

EXPORT_DELIVERY_AUDIT = f"""
    with {RECORDS_CTE},
    files as (
        select split_part(file_name, '_', 1) as collector, export_date, count(*) as n_deliveries,
            first(len(pieces) order by delivered_at desc, file_id desc) filter (len(pieces) > 0) as n_newest,
            max(len(pieces)) as n_most
        from framed
        group by file_name, export_date
    ),
    days as (
        select unnest(generate_series(min(export_date), max(export_date), interval 1 day))::date as export_date
        from files
    )
    select collector, export_date, count(files.n_deliveries) as n_files,
        coalesce(sum(files.n_deliveries), 0)::bigint as n_deliveries, coalesce(sum(n_newest), 0)::bigint as n_records,
        case when n_files = 0 then 'missing' when count(n_newest) < n_files then 'empty'
            when bool_or(n_newest < n_most) then 'shrunk' else 'ok' end as status
    from (select distinct collector from files) cross join days left join files using (collector, export_date)
    group by collector, export_date
"""
