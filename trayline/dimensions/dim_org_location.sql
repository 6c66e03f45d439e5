-- The organisation-location bridge.
WITH links AS (
    SELECT organizationid, locationid, min(organizationtype) AS organizationtype FROM unit_parents GROUP BY ALL
)
SELECT links.*, parent.unitname AS organizationname, p.* EXCLUDE (locationid),
    coalesce(bool_or(own.roundupforcharity) OVER (PARTITION BY organizationid), false) AS roundupforcharity
FROM links
JOIN places p ON p.locationid = links.locationid
JOIN dim_organization own ON own.id = links.locationid
LEFT JOIN current_units parent ON parent.id = organizationid
