"""Shared fragments of the DuckDB reference SQL that the tests compare the Spark queries against.

The reference statements are in ``*_sql`` modules next to their queries. They define the expected results as
simply as possible, with no regard for scale, and share no logic with the Spark code.
"""

from __future__ import annotations

ANCHOR_TIMESTAMP = "timestamp '2014-11-03 00:00:00'"
TERMINATOR = r"('\ |' || chr(10))"
DETAIL_COLUMNS = """event_time, title, clear_time, alarm_text, standard_alarm_id, standard_name, district, site,
    ne_name, alarm_type, severity, eqp_id, eqp_object_class, maker"""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that strictly parses the string expression ``expr`` as a timestamp, giving null if invalid."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"case when strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} and year({parsed}) > 0 then {parsed} end"


def bucket(timestamp_expr: str, width_minutes: str = "10") -> str:
    """Return SQL for the bucket index of ``timestamp_expr``, given a bucket width in minutes."""
    return f"floor(date_diff('second', {ANCHOR_TIMESTAMP}, {timestamp_expr}) / (60 * {width_minutes}))::int"


def head_sets(source: str = "kept", keys: str = "ne") -> str:
    """Build the ``heads`` (keys, bucket) and ``sets`` (keys, heads, n) CTEs from ``source``."""
    return f"""
    heads as (select {keys}, bucket from {source} except select {keys}, bucket + 1 from {source}),
    sets as (select {keys}, list(bucket) as heads, count(*)::int as n from heads group by all)"""


def scored_pairs_cte(join_condition: str, source: str = "sets") -> str:
    """Build the ``scored`` CTE: self-join the in-band rows of ``source`` as ``x`` and ``y`` and score each pair."""
    return f"""
    banded as (select * from {source} where n between 11 and 49),
    scored as (
        select x, y, len(list_intersect(x.heads, y.heads))::int as shared, shared / (x.n + y.n - shared) as coef
        from banded x join banded y on {join_condition}
    )"""


COMPARABLE_SIZE_CONDITION = "abs(x.n - y.n) / greatest(x.n, y.n) < 0.2"
DIRECTED_SIZE_CONDITION = "abs(x.n - y.n) / x.n < 0.2"

PARSED_ALARMS_CTE = f"""
    timed as (
        select *, int_id || '_' || object_class as ne, {parse_timestamp_sql("event_time")} as event_ts,
            {bucket("event_ts")} as bucket, nullif(standard_alarm_id, '') as code
        from alarms
        where ne is not null and event_ts is not null
    )"""

CLEAN_ALARMS_CTE = f"""{PARSED_ALARMS_CTE},
    kept as (select * from timed where not contains(int_id, 'E') and object_class <> '150111')"""

LINKS_FROM_SETS_CTE = f"""{scored_pairs_cte(f"x.ne < y.ne and {COMPARABLE_SIZE_CONDITION}")},
    links as (select x.ne as ne_a, y.ne as ne_b, coef from scored where coef > 0.4),
    edges as (select ne_a as ne, ne_b as partner, coef from links union all select ne_b, ne_a, coef from links)"""

LINKS_CTE = f"{CLEAN_ALARMS_CTE}, {head_sets()}, {LINKS_FROM_SETS_CTE}"

ORIENTED_PAIRS_CTE = f"""{head_sets()}, {scored_pairs_cte(f"x.ne <> y.ne and {DIRECTED_SIZE_CONDITION}")},
    numbers as (
        select ne, case when regexp_full_match(replace(ne, '_', ''), '-?[0-9]{{1,18}}')
            then try_cast(replace(ne, '_', '') as bigint) end as number
        from sets
    ),
    oriented as (
        select distinct if(p.number > q.number, p.ne, q.ne) as ne_left,
            if(p.number > q.number, q.ne, p.ne) as ne_right, coef
        from scored join numbers p on p.ne = x.ne join numbers q on q.ne = y.ne
        where coef > 0.4
    )"""

EQUIPMENT_PAIRS_CTE = f"""{head_sets(keys="eqp_id, int_id")},
    {scored_pairs_cte(f"x.eqp_id = y.eqp_id and x.int_id <> y.int_id and {DIRECTED_SIZE_CONDITION}")},
    equipment_pairs as (
        select x.eqp_id as eqp_id, x.int_id as id1, y.int_id as id2, coef from scored where coef > 0.4
    )"""

ALARM_RUNS_CTE = f"""{CLEAN_ALARMS_CTE},
    in_runs as (select *, bucket - dense_rank() over (partition by ne order by bucket) as run from kept)"""

COMMON_HEADS_CTE = f"""{LINKS_CTE},
    starts as (
        select ne, bucket, min(event_ts) as first_time, string_agg(distinct code, '+' order by code) as codes
        from kept join heads using (ne, bucket)
        group by all
    ),
    common_heads as (
        select ne_a, ne_b, a.bucket, a.first_time as time_a, b.first_time as time_b,
            a.codes as codes_a, b.codes as codes_b
        from links join starts a on a.ne = ne_a join starts b on b.ne = ne_b and b.bucket = a.bucket
    )"""

RECORDS_CTE = f"""
    framed as (
        select * exclude (content), ends_with(content, {TERMINATOR}) as is_closed,
            list_filter(string_split(content, {TERMINATOR}), lambda piece: piece <> '') as pieces
        from alarm_files
    ),
    texts as (
        select * exclude (pieces), len(pieces) as n_in_file, unnest(pieces) as record,
            generate_subscripts(pieces, 1)::int as record_no
        from framed
    ),
    records as (
        select *, len(f)::int as n_fields, f[14] as int_id, f[15] as object_class, f[18] as event_time,
            f[19] as clear_time, f[38] as severity, f[57] as alarm_type, f[59] as title, f[64] as alarm_text,
            f[126] as maker, f[134] as standard_name, f[135] as standard_alarm_id, f[154] as eqp_id,
            f[155] as eqp_object_class, f[157] as district, f[158] as site, f[175] as ne_name,
            int_id || '_' || object_class as ne,
            not contains(int_id, 'E') and object_class <> '150111' as is_clean,
            {parse_timestamp_sql("event_time")} as exact_ts, {parse_timestamp_sql("left(event_time, 19)")} as leading_ts,
            {bucket("leading_ts")} as bucket
        from (select *, string_split(record, '_|') as f from texts)
    )"""
