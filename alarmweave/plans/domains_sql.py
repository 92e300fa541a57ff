"""DuckDB reference SQL for the graph queries that can be expressed in SQL."""

from alarmweave.shared_sql import COMMON_HEADS_CTE, LINKS_CTE

_COMPONENT_MEMBERS_CTE = """
    reach as (
        select ne, ne as other from edges
        union
        select reach.ne, partner from reach join edges on edges.ne = other
    ),
    members as (select ne, min(other) as component, count(*) as n_members from reach group by ne)"""

ASSOCIATION_COMPONENTS = f"""
    with recursive {LINKS_CTE}, {_COMPONENT_MEMBERS_CTE},
    sizes as (select component, count(*) as n_links from links join members on ne = ne_a group by component)
    select ne, component, n_members, n_links from members join sizes using (component)
"""

FAULT_DOMAIN_EPISODES = f"""
    with recursive {COMMON_HEADS_CTE}, {_COMPONENT_MEMBERS_CTE}
    select component, bucket, n_members, count(*) as n_starting, min(first_time) as first_time,
        first(ne order by first_time, ne) as first_ne
    from members join starts using (ne)
    group by all
    having n_starting > n_members / 2
"""

ASSOCIATION_BACKBONE = f"""
    with recursive {LINKS_CTE},
    ranked as (select *, row_number() over (order by coef desc, ne_a, ne_b) as place from links),
    steps as (select ne_a as ne, ne_b as partner, place from ranked union all select ne_b, ne_a, place from ranked),
    reach as (
        select place, ne_a as ne from ranked
        union
        select reach.place, partner from reach join steps on steps.ne = reach.ne and steps.place < reach.place
    )
    select ne_a, ne_b, coef from ranked anti join reach on reach.place = ranked.place and ne = ne_b
"""

ASSOCIATION_COMMUNITIES = f"""
    with recursive {LINKS_CTE},
    voters as (select ne, partner from edges union all select distinct ne, ne from edges),
    labels as (
        select distinct ne, ne as label, 0 as pass from edges
        union all
        select ne, first(label order by votes desc, label), pass + 1
        from (
            select voters.ne, label, pass, count(*) as votes
            from voters join labels on labels.ne = partner
            where pass < 10
            group by all
        )
        group by ne, pass
    )
    select ne, label as community, count(*) over (partition by label) as n_members from labels where pass = 10
"""

ROOT_CAUSE_RANK = f"""
    with recursive {COMMON_HEADS_CTE},
    leads as (select ne_a, ne_b, sum(sign(epoch(time_b) - epoch(time_a))) as lead_of_a from common_heads group by all),
    arcs as (
        select source, target, count(*) over (partition by source) as out_degree
        from (
            select ne_b as source, ne_a as target from leads where lead_of_a >= 0
            union all
            select ne_a, ne_b from leads where lead_of_a <= 0
        )
    ),
    nodes as (select ne, count(*) over () as n, ne not in (select source from arcs) as is_sink from edges group by ne),
    flows as (
        select source, target, 1 / out_degree as passed, 0 as stranded from arcs
        union all
        select ne, ne, 0, is_sink::int from nodes
    ),
    scores as (
        select ne, n, 1 / n as score, 0 as pass from nodes
        union all
        select target, n,
            0.15::double / n + 0.85 * (sum(score * passed) + sum(sum(score * stranded)) over () / n), pass + 1
        from scores join flows on source = ne
        where pass < 20
        group by target, n, pass
    )
    select ne, score from scores where pass = 20
"""

REQUESTED_IMPACT_HOPS = f"""
    with recursive {LINKS_CTE},
    walks as (
        select ne_1 as source_ne, [ne_1] as frontier, [ne_1] as seen, 0 as hops from pair_requests group by ne_1
        union all
        select source_ne, list(distinct partner), seen || list(distinct partner), hops + 1
        from (select *, unnest(frontier) as ne from walks) join edges using (ne)
        where not list_contains(seen, partner)
        group by source_ne, seen, hops
    )
    select source_ne, unnest(frontier) as ne, hops from walks where hops > 0
"""
