WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
               )) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS MATERIALIZED (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT lang, size,
               unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces)
    )
    GROUP BY ALL HAVING f >= 100
),
cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM frequent c
    WHERE NOT EXISTS (
        FROM frequent longer
        WHERE longer.lang = c.lang AND longer.size > c.size AND longer.f >= c.f
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
),
scored AS (
    SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN frequent tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
