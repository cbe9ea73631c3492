WITH clauses AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS clause
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, words[start:start + length - 1] AS words, count(*) AS f
    FROM (SELECT lang, regexp_extract_all(clause, '[^ \t]+') AS words FROM clauses),
        unnest([1, 2, 3]) lengths(length), unnest(range(1, len(words) - length + 2)) starts(start)
    GROUP BY ALL
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), pieces AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a AS longer
    FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT c.*, unnest(range(1, len(c.words))) AS cut
    FROM candidates c
    ANTI JOIN pieces p ON c.lang = p.lang AND c.words = p.words AND 100 * longer >= 50 * a
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:cut]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
