-- The screens and screen elements named in payloads.
WITH members AS (
    SELECT 'view' AS kind, viewname AS member_name, '' AS sourceelementid FROM screen_events WHERE viewname IS NOT NULL
    UNION
    SELECT 'element', elementname, element_id FROM screen_events WHERE element_id IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY sourceelementid, member_name) AS member_key FROM members
