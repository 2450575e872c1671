"""DuckDB equivalents of the reports that can be expressed in SQL. Queries read views named after the corpus tables."""

_WORDS_CTE = r"""
    texts AS (
        SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
"""


def _windows_cte(length: int) -> str:
    """Build a CTE pairing each word with the window that starts at it, or null if too few words remain."""
    return f"""
    windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = {length} THEN string_agg(word, ' ') OVER ahead END AS phrase
        FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)
    )
"""


REPEATED_PASSAGES = f"""
    WITH {_WORDS_CTE}, {_windows_cte(35)},
    counted AS (SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows),
    judged AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id
"""

COMMON_LINES = r"""
    WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
    lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
    keyed AS (
        SELECT *, translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS line_key
        FROM lines
    ),
    common AS (
        SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
        GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
    ),
    judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (line_key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged
    GROUP BY doc_id
"""

REPEATED_BYTES = """
    WITH contents AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
    places AS (SELECT doc_id, content, unnest(range(1, octet_length(content) + 1)) AS place FROM contents),
    strings AS (
        SELECT doc_id, place, hex(content[place:place]) AS byte,
            CASE WHEN place + 199 <= octet_length(content) THEN md5_number(content[place:place + 199]) END AS string
        FROM places
    ),
    counted AS (SELECT *, count(string) OVER (PARTITION BY string) > 1 AS repeats FROM strings),
    judged AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM counted
    ),
    spans AS (
        SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM judged
    )
    SELECT doc_id, count(byte) AS n_bytes, count(byte) FILTER (removed) AS n_removed,
        count(byte) FILTER (opens) AS n_spans,
        sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
    FROM documents LEFT JOIN spans USING (doc_id)
    GROUP BY doc_id
"""


def _assignments_cte(n_updates: int) -> str:
    """Build a CTE assigning each subvector to its nearest centroid after ``n_updates`` codebook updates."""
    return f"""
    assigned_{n_updates} AS (
        SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
        FROM components JOIN codebooks_{n_updates} USING (part, place)
        GROUP BY vec_id, part, entry
        QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
    )
"""


def _codebooks_cte(n_updates: int) -> str:
    """Build a CTE computing the codebooks after ``n_updates`` updates from the previous iteration's assignments."""
    return f"""
    codebooks_{n_updates} AS (
        SELECT entry, part, place, coalesce(mean, centre) AS centre
        FROM codebooks_{n_updates - 1} LEFT JOIN (
            SELECT entry, place, floor(sum(value) / count(*))::BIGINT AS mean
            FROM assigned_{n_updates - 1} JOIN components USING (vec_id, part) GROUP BY entry, place
        ) USING (entry, place)
    )
"""


VECTOR_CODES = f"""
    WITH usable AS (FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    listed AS (
        SELECT vec_id, len(embedding) // 16 AS width, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS place
        FROM usable
    ),
    components AS (
        SELECT vec_id, (place - 1) // width AS part, place, floor(256 * x::DOUBLE)::BIGINT AS value FROM listed
    ),
    codebooks_0 AS (
        SELECT dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, part, place, value AS centre
        FROM components QUALIFY entry < 64
    ),
    {_assignments_cte(0)}, {_codebooks_cte(1)}, {_assignments_cte(1)}, {_codebooks_cte(2)}, {_assignments_cte(2)},
    coded AS (
        SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
        FROM assigned_2 GROUP BY vec_id
    )
    SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
        (SELECT sha256(string_agg(centre::TEXT, ',' ORDER BY part, entry, place)) FROM codebooks_2) AS codebooks_sha256
    FROM coded JOIN usable USING (vec_id)
"""

FILTER_ORDERS = f"""
    WITH RECURSIVE {_WORDS_CTE},
    judged AS (
        SELECT coalesce(lang, '') AS part, quality = 1 AS is_good, toxic = 1 AS is_toxic, concat(
            if(len(words) < 100, 'A', ''),
            if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(text, '[A-Z]')) > 10 * length(text), 'C', ''),
            if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')
        ) AS failed
        FROM texts JOIN (SELECT doc_id, lang FROM documents) USING (doc_id) LEFT JOIN labels USING (doc_id)
    ),
    letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
    orders AS (
        SELECT '' AS filter_order
        UNION ALL
        SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
    ),
    steps AS (SELECT *, strpos(filter_order, letter)::INT AS step FROM orders, letters WHERE length(filter_order) = 5),
    outcomes AS (
        SELECT *, contains(failed, letter) AS fails,
            translate(failed, left(filter_order, step - 1), '') <> failed AS gone
        FROM judged, steps
    )
    SELECT part, filter_order, step,
        count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND is_good) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND is_toxic) AS toxic_lost,
        (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
    FROM outcomes
    GROUP BY part, filter_order, step, letter
"""
