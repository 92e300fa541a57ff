"""DuckDB reference SQL for the alarm code queries."""

from alarmweave.shared_sql import ALARM_RUNS_CTE, CLEAN_ALARMS_CTE

CODE_COOCCURRENCE = f"""
    with {CLEAN_ALARMS_CTE},
    items as (
        select eqp_id, bucket, code, count(*) over (partition by code) as n
        from (select distinct eqp_id, bucket, code from kept where code is not null and eqp_id <> '')
    )
    select a.code as code_a, b.code as code_b, a.n as n_a, b.n as n_b, count(*) as n_both,
        count(*) / (a.n + b.n - count(*)) as coef,
        count(*) * (select count(distinct (eqp_id, bucket)) from items) / (a.n * b.n) as lift
    from items a join items b using (eqp_id, bucket)
    where a.code < b.code
    group by a.code, b.code, a.n, b.n
    having n_both >= 5
"""

LOW_HIGH_CODE_RULES = f"""
    with {CLEAN_ALARMS_CTE},
    items as (
        select eqp_id, bucket, object_class, code, standard_name, count(*) over (partition by object_class, code) as n
        from (select distinct eqp_id, bucket, object_class, code from kept where code is not null and eqp_id <> '')
        left join alarm_codes on standard_alarm_id = code
    )
    select low.code as code_706, high.code as code_10011, low.standard_name as name_706,
        high.standard_name as name_10011, low.n as n_if, count(*) as n_both, count(*) / any_value(low.n) as confidence
    from items low join items high using (eqp_id, bucket)
    where low.object_class = '706' and high.object_class = '10011'
    group by all
    having n_both >= 5
"""

CODE_TRANSITIONS = f"""
    with {CLEAN_ALARMS_CTE},
    steps as (
        select lag(code) over in_order as from_code, code as to_code,
            date_diff('second', lag(event_ts) over in_order, event_ts) as gap
        from (select distinct ne, event_ts, code from kept where code is not null)
        window in_order as (partition by ne order by event_ts, code)
    )
    select from_code, to_code, count(*) as n, count(*) / sum(count(*)) over (partition by from_code) as probability,
        avg(gap) as mean_gap_seconds
    from steps
    where gap <= 600
    group by from_code, to_code
"""

# Enumerate every subsequence of each list in `items` (list_id, place, code), then keep the frequent ones.
_FREQUENT_PATTERNS_SQL = """
    sublists as (
        select list_id, place, [code] as codes from items
        union all
        select list_id, items.place, list_append(codes, code)
        from sublists join items using (list_id)
        where items.place > sublists.place
    ),
    frequent as (
        select codes, count(*) as n, (select count(distinct list_id) from items) as n_lists
        from sublists
        where len(codes) > 1
        group by codes
        having n >= 5 and 2000 * n >= (select count(distinct list_id) from items)
    )"""

FREQUENT_CODE_SETS = f"""
    with recursive {CLEAN_ALARMS_CTE},
    items as (select distinct ne || '@' || bucket as list_id, code as place, code from kept where code is not null),
    {_FREQUENT_PATTERNS_SQL}
    select array_to_string(codes, '+') as codes, len(codes)::int as n_codes, n as n_baskets, n / n_lists as support
    from frequent
"""

FREQUENT_CODE_SEQUENCES = f"""
    with recursive {ALARM_RUNS_CTE},
    items as (
        select ne || '@' || run as list_id, min(event_time) || code as place, code
        from in_runs
        where code is not null
        group by ne, run, code
    ),
    {_FREQUENT_PATTERNS_SQL}
    select array_to_string(codes, '>') as codes, len(codes)::int as n_codes, n as n_runs from frequent
"""
