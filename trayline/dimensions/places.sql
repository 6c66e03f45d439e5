-- Each unit's name and place.
SELECT id AS locationid, unitname AS locationname, city, timezone,
    if(coordinates IS NULL, NULL, trim(split_part(regexp_replace(coordinates, '[()]', '', 'g'), ',', 1))) AS latitude,
    if(coordinates IS NULL, NULL, trim(split_part(regexp_replace(coordinates, '[()]', '', 'g'), ',', 2))) AS longitude
FROM current_units
