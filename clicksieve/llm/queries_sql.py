"""DuckDB reference SQL that defines the expected results of selected corpus queries."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = f"""
WITH lowered AS (SELECT doc_id, {_LOWERED} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM lowered
WINDOW copies AS (PARTITION BY text)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id != found.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (
        SELECT lang, unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS phrase
        FROM pieces, range(1, 4) AS sizes(size)
    )
    GROUP BY ALL
), candidates AS (
    SELECT * FROM counts WHERE len(phrase) > 1 AND f >= 10
), nested AS (
    SELECT lang, unnest([phrase[1:2], phrase[2:3]]) AS phrase, f FROM candidates WHERE len(phrase) = 3
), cuts AS (
    SELECT lang, phrase, f AS a, unnest(range(1, len(phrase))) AS k
    FROM candidates AS own
    WHERE NOT EXISTS (FROM nested WHERE lang = own.lang AND phrase = own.phrase AND 100 * f >= 50 * own.f)
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.phrase, ' ') AS phrase, a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.phrase = cuts.phrase[:k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.phrase = cuts.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
