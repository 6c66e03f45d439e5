WITH text_pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), language_sizes AS (
    SELECT lang, sum(len(words))::bigint AS n FROM text_pieces GROUP BY lang
), frequent_phrases AS (
    SELECT lang, words[place:place + size - 1] AS words, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM text_pieces), range(1, 6) AS sizes(size)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL
    HAVING count(*) >= 100
), phrase_cuts AS (
    SELECT *, array_to_string(words, ' ') AS phrase, unnest(range(1, len(words))) AS k FROM frequent_phrases
), weakest_cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r, n,
        (1000::hugeint * c.f * n // (head.f::hugeint * tail.f))::bigint AS score
    FROM phrase_cuts c
    JOIN frequent_phrases head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent_phrases tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    JOIN language_sizes s ON s.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score,
    (SELECT count(*) FROM frequent_phrases e
        WHERE e.lang = w.lang AND array_to_string(e.words[2:], ' ') = w.phrase) AS left_extensions,
    (SELECT count(*) FROM frequent_phrases e
        WHERE e.lang = w.lang AND array_to_string(e.words[:-2], ' ') = w.phrase) AS right_extensions
FROM weakest_cuts w
WHERE NOT EXISTS (
    SELECT 1 FROM weakest_cuts longer
    WHERE longer.lang = w.lang AND longer.a = w.a AND longer.phrase <> w.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || w.phrase || ' '))
QUALIFY rank <= 2000
