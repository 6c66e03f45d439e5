-- Every item and modifier name with its normalized text, its sorted key and its trigrams.
WITH names AS (
    SELECT menuitemname AS name FROM menu_feed UNION SELECT modifiername FROM modifier_feed
), spelt AS (
    SELECT name, flatten([
        CASE WHEN regexp_full_match(w, '[0-9]+pc') THEN [w[:-3], 'piece']
            WHEN w = 'oz' THEN ['ounce'] WHEN w = 'slaw' THEN ['coleslaw'] ELSE [w] END
        FOR w IN regexp_extract_all(lower(name), '[\pL0-9_]+')]) AS words
    FROM names
)
SELECT name, words, array_to_string(words, ' ') AS plain, array_to_string(list_sort(words), ' ') AS name_key,
    list_distinct(flatten([[substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)] FOR w IN words])) AS grams
FROM spelt WHERE len(words) > 0
