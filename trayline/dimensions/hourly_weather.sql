-- Typed weather per location, day and hour.
WITH calls AS (
    SELECT *, CASE WHEN json_valid(weatherinfo) THEN weatherinfo::json END AS doc
    FROM weather_days WHERE starts_with(weatherinfo, '{"Date":')
), days AS (
    SELECT locationid, doc, try_cast(doc ->> 'Date' AS date) AS weatherdate
    FROM calls WHERE regexp_full_match(doc ->> 'Date', '\d{4}-\d\d-\d\d') AND weatherdate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationid, weatherdate ORDER BY apicalldate DESC) = 1
), entries AS (
    SELECT locationid, weatherdate, unnest(json_keys(doc, '$.Hours')) AS entry_key, unnest(doc -> '$.Hours.*') AS h
    FROM days
)
SELECT locationid, weatherdate, try_cast(h ->> 'Hour' AS int) AS hh, organizationid,
    year(weatherdate)::int AS yyyy, week(weatherdate)::int AS ww,
    try_cast(h ->> 'Humidity' AS int) AS humidity, h ->> 'Condition' AS weather_condition,
    try_cast(h ->> 'TemperatureInCelcius' AS decimal(8,2)) AS temperature_c,
    try_cast(h ->> 'RainMm' AS decimal(8,2)) AS rain_mm,
    try_cast(h ->> 'WindSpeedKmh' AS decimal(8,2)) AS wind_speed_kmh,
    try_cast(h ->> 'IsRaining' AS boolean) AS is_raining, try_cast(h ->> 'IsHot' AS boolean) AS is_hot,
    try_cast(h ->> 'IsDaytime' AS boolean) AS is_daytime
FROM entries LEFT JOIN owners USING (locationid)
WHERE hh IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY locationid, weatherdate, hh ORDER BY entry_key) = 1
