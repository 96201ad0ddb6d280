"""DuckDB equivalents of the corpus jobs that can be expressed in SQL. For small tables only."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_DOCUMENT_WORDS = f"SELECT *, {_WORDS.format(text='text')} AS words FROM documents"
_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Propagate each id along links to larger ids. A node's minimum origin is its connected component id.
_REACHABILITY_CTE = """
    reached(id, origin) AS (
        SELECT id, id FROM nodes
        UNION
        SELECT b, origin FROM reached JOIN links ON a = id AND b > origin
    )"""

JACCARD_GROUPS = f"""
    WITH RECURSIVE nodes AS (
        SELECT doc_id AS id, list_distinct([
            array_to_string(words[i:i + 3], ' ')
            FOR i IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
        ]) AS shingles
        FROM (SELECT doc_id, {_WORDS.format(text=_LOWERCASE_TEXT)} AS words FROM documents)
    ),
    tokens AS (SELECT id, len(shingles) AS n, unnest(shingles) AS shingle FROM nodes),
    links AS MATERIALIZED (
        SELECT x.id AS a, y.id AS b
        FROM tokens x JOIN tokens y USING (shingle)
        GROUP BY x.id, y.id, x.n, y.n
        HAVING 100 * count(*) >= 85 * (x.n + y.n - count(*))
    ),
    {_REACHABILITY_CTE}
    SELECT id AS doc_id, len(shingles) AS n_shingles, min(origin) AS component_id
    FROM nodes JOIN reached USING (id)
    GROUP BY ALL
"""

EMBEDDING_GROUPS = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS MATERIALIZED (
        FROM nodes
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector])
          AND list_bool_or([x <> 0 FOR x IN vector])
    ),
    links AS MATERIALIZED (
        SELECT x.id AS a, y.id AS b
        FROM usable x JOIN usable y ON len(x.vector) = len(y.vector) AND x.id <> y.id
        WHERE list_cosine_similarity(x.vector, y.vector) >= 0.9
    ),
    {_REACHABILITY_CTE}
    SELECT id AS vec_id,
           (SELECT count(*) FROM links WHERE a = id) AS n_links,
           min(origin) AS component_id,
           id = min(origin) AS kept
    FROM reached
    GROUP BY id
"""

REPEATED_PASSAGES = f"""
    WITH placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM ({_DOCUMENT_WORDS})
    ),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS n
        FROM placed
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
        )
    ),
    starts AS (
        SELECT doc_id, word, place, n = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
        FROM windows
    ),
    judged AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) gone
        FROM starts
    )
    SELECT doc_id,
           count(word) AS n_words,
           count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id
"""
