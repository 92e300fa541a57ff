"""DuckDB reference SQL for the nearest-neighbour queries."""

from alarmweave.shared_sql import CLEAN_ALARMS_CTE, LINKS_CTE, head_sets

NE_TOP_PARTNERS = f"""
    with {LINKS_CTE}
    select ne, row_number() over (partition by ne order by coef desc, partner)::int as partner_no, partner, coef,
        count(*) over (partition by ne) as n_partners
    from edges
    qualify partner_no <= 5
"""

REQUESTED_NEAREST_ELEMENTS = f"""
    with {CLEAN_ALARMS_CTE}, {head_sets()},
    compared as (
        select x.ne, y.ne as partner, len(list_intersect(x.heads, y.heads))::int as n_shared,
            n_shared / (x.n + y.n - n_shared) as coef
        from sets x join sets y on x.ne <> y.ne
        where x.ne in (select ne_1 from pair_requests)
    )
    select ne, row_number() over (partition by ne order by coef desc, partner)::int as partner_no,
        partner, n_shared, coef
    from compared
    where n_shared >= 3
    qualify partner_no <= 10
"""
