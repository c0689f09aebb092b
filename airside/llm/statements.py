"""Brute-force reference implementations of selected queries in DuckDB SQL, used by the tests to verify results."""

_VALID_VECTORS_SQL = """
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND list_bool_and([isfinite(value) FOR value IN embedding])
        AND list_bool_or([value != 0 FOR value IN embedding])
"""

EUCLIDEAN_NEIGHBOURS_SQL = f"""
WITH vectors AS ({_VALID_VECTORS_SQL}), measured AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_distance(query.vector, other.vector) AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INTEGER AS rank, vec_id, score
FROM measured
QUALIFY rank <= 10
"""

HAMMING_NEIGHBOURS_SQL = f"""
WITH codes AS (
    SELECT vec_id, array_to_string([(value > 0)::INTEGER FOR value IN vector], '')::BIT AS code
    FROM ({_VALID_VECTORS_SQL})
), measured AS (
    SELECT query.vec_id AS query_id, other.vec_id, bit_count(xor(query.code, other.code))::INTEGER AS distance
    FROM codes AS query JOIN codes AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER nearest)::INTEGER AS rank, vec_id, distance
FROM measured
WINDOW nearest AS (PARTITION BY query_id ORDER BY distance, vec_id)
QUALIFY rank <= 10
"""

_WORDS_SQL = r"SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"

REPEATED_SPAN_REMOVAL_SQL = f"""
WITH placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM ({_WORDS_SQL})
), windows AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN md5_number(string_agg(word, ' ') OVER ahead) END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeated FROM windows
), covered AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

DOCUMENT_CLASSES_SQL = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words || ['']) AS word, unnest(range(len(words) + 1)) AS place
    FROM ({_WORDS_SQL})
), shingles AS (
    SELECT doc_id, greatest(n_words - 4, 1) AS size, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place < size
), weights AS (
    SELECT doc_id, size, shingle, count(*) AS weight FROM shingles GROUP BY ALL
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM weights AS one JOIN weights AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 9 * sum(least(one.weight, other.weight)) >= 4 * (one.size + other.size)
), reached AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT doc_id, min(partner) AS class_id, min(partner) = doc_id AS is_first FROM reached GROUP BY doc_id
"""
