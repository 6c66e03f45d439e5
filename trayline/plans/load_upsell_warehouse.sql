-- The rows per table and location that one upsell load of all folders stores.
WITH stored(table_name, locationid) AS (
    SELECT 'fact_prompts', locationid FROM fact_prompts
    UNION ALL SELECT 'fact_offers', locationid FROM offer_analysis
    UNION ALL SELECT 'fact_modifier_impressions', locationid FROM fact_modifier_impressions
    UNION ALL SELECT 'fact_modifier_sessions', locationid FROM fact_modifier_sessions
    UNION ALL SELECT 'fact_modifier_interactions', locationid FROM recorded_modifier_interactions
    UNION ALL SELECT 'fact_modifier_interactions', locationid FROM inferred_modifier_interactions
)
SELECT *, count(*) AS row_count FROM stored GROUP BY ALL
