-- Every entry of every prompt list, with its level before and after relabelling.
WITH entries AS (
    SELECT locationid, transactionheaderid, recommendationid, 'offered' AS list_name, n::int AS list_position,
        e.itemId AS itemid, e.upsellLevel AS old_level
    FROM prompt_lists, unnest(offered) WITH ORDINALITY t(e, n)
    UNION ALL
    SELECT locationid, transactionheaderid, recommendationid, 'selected', n::int, e.itemId, e.upsellLevel
    FROM prompt_lists, unnest(selected) WITH ORDINALITY t(e, n)
), scoped AS (
    SELECT locationid, transactionheaderid,
        coalesce(is_smart_upsells_enabled AND businessdate BETWEEN '2026-03-01' AND '2026-03-10', false) AS in_scope
    FROM fact_orders LEFT JOIN dim_organization ON id = locationid
)
SELECT entries.*,
    CASE WHEN in_scope AND old_level IN ('AI', 'AIOrder') THEN 'AI-Order'
        WHEN in_scope AND old_level IN ('Item', 'AIItem') THEN 'AI-Item' ELSE old_level END AS new_level,
    in_scope
FROM entries JOIN scoped USING (locationid, transactionheaderid)
