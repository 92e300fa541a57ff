"""DuckDB reference SQL for the inventory queries."""

from alarmweave.shared_sql import CLEAN_ALARMS_CTE, LINKS_CTE

INVENTORY_RECONCILIATION = f"""
    with {CLEAN_ALARMS_CTE},
    seen as (
        select ne, last(eqp_id order by event_ts, msg_id) filter (eqp_id <> '') as eqp_id,
            count(distinct alarm_id) as n_alarms
        from kept
        group by ne
    ),
    listed as (select * from network_elements where object_class <> '150111')
    select ne,
        case
            when listed.ne is null then 'unlisted'
            when seen.ne is null then 'silent'
            when listed.eqp_id <> seen.eqp_id then 'other_equipment'
            else 'ok'
        end as status,
        listed.eqp_id as listed_eqp_id, seen.eqp_id as seen_eqp_id, coalesce(n_alarms, 0) as n_alarms
    from seen full join listed using (ne)
"""

ELEMENT_REHOMING_HISTORY = f"""
    with {CLEAN_ALARMS_CTE},
    messages as (select distinct ne, event_ts, msg_id, eqp_id from kept where eqp_id <> ''),
    moves as (
        select *, eqp_id is distinct from lag(eqp_id) over (partition by ne order by event_ts, msg_id) as moved
        from messages
    ),
    stays as (select *, count_if(moved) over (partition by ne order by event_ts, msg_id)::int as stay_no from moves)
    select ne, stay_no, eqp_id, min(event_ts) as valid_from,
        lead(min(event_ts)) over (partition by ne order by stay_no) as valid_to, count(*) as n_messages
    from stays
    group by ne, stay_no, eqp_id
"""

_TOPOLOGY_LINKS_CTE = f"""{LINKS_CTE},
    homes as (select ne, equipment.* from network_elements join equipment using (eqp_id)),
    placed as (
        select ne_a, ne_b, coef, least(a.eqp_id, b.eqp_id) as eqp_a, greatest(a.eqp_id, b.eqp_id) as eqp_b,
            case
                when a.ne is null or b.ne is null then 'unknown'
                when a.eqp_id = b.eqp_id then 'same_equipment'
                when a.uplink_id = b.eqp_id or b.uplink_id = a.eqp_id then 'uplink'
                when a.site = b.site then 'same_site'
                else 'unrelated'
            end as relation
        from links left join homes a on a.ne = ne_a left join homes b on b.ne = ne_b
    )"""

PAIR_TOPOLOGY_CHECK = (
    f"with {_TOPOLOGY_LINKS_CTE} select ne_a, ne_b, coef, relation from placed"
)

UNRECORDED_DEPENDENCIES = f"""
    with {_TOPOLOGY_LINKS_CTE}
    select eqp_a, eqp_b, count(*) as n_links, avg(coef) as mean_coef, max(coef) as max_coef
    from placed
    where relation = 'unrelated'
    group by all
"""

PAIR_COMMON_UPSTREAM = f"""
    with recursive {LINKS_CTE},
    paths as (
        select ne, eqp_id, uplink_id, [eqp_id] as visited from network_elements join equipment using (eqp_id)
        union all
        select ne, up.eqp_id, up.uplink_id, list_append(visited, up.eqp_id)
        from paths join equipment up on up.eqp_id = paths.uplink_id
        where not list_contains(visited, up.eqp_id)
    ),
    nearest as (
        select ne_a, ne_b, a.eqp_id as upstream_id, len(a.visited)::int - 1 as hops_a, len(b.visited)::int - 1 as hops_b
        from links join paths a on a.ne = ne_a join paths b on b.ne = ne_b and b.eqp_id = a.eqp_id
        qualify row_number() over (partition by ne_a, ne_b order by hops_a + hops_b, upstream_id) = 1
    )
    select ne_a, ne_b, upstream_id, hops_a, hops_b from links left join nearest using (ne_a, ne_b)
"""
