-- The items that each modifier was bought with, by week.
WITH counts AS (
    SELECT locationid, date_trunc('week', businessdate)::date AS week_start, modifierid, menuitemid, organizationid,
        count(*) AS loc_count
    FROM fact_line_modifiers JOIN owners USING (locationid)
    WHERE menuitemid IS NOT NULL AND businessdate IS NOT NULL GROUP BY ALL
), widened AS (
    SELECT *, (sum(loc_count) OVER (PARTITION BY organizationid, week_start, modifierid, menuitemid))::bigint
        AS org_count
    FROM counts
)
SELECT * EXCLUDE (org_count),
    (100 * loc_count // sum(loc_count) OVER here)::int AS loc_pct,
    (row_number() OVER (here ORDER BY loc_count DESC, menuitemid))::int AS loc_rank,
    org_count, (100 * org_count // sum(loc_count) OVER everywhere)::int AS org_pct,
    (dense_rank() OVER (everywhere ORDER BY org_count DESC, menuitemid))::int AS org_rank
FROM widened
WINDOW here AS (PARTITION BY locationid, week_start, modifierid),
    everywhere AS (PARTITION BY organizationid, week_start, modifierid)
