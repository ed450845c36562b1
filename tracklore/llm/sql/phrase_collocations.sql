WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(string_split_regex(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS split (piece)
),
occurrences AS (
    SELECT lang, unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 4) AS sizes (size)
),
counts AS MATERIALIZED (SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS MATERIALIZED (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10),
inside AS (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3),
cuts AS (
    SELECT lang, words, a, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (FROM inside i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.a >= 50 * c.a)
),
weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000
