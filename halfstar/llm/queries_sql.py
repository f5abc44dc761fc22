"""DuckDB reference queries for the reports in `queries` that can be expressed in SQL."""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

QUALITY_VERDICTS_SQL = r"""
WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           len([w FOR w IN words IF regexp_matches(w, '[A-Za-z]|[^\x00-\x7F]')]) AS n_letter_words,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words
    FROM cut LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND (100 * n_dup_lines <= 30 * n_lines OR n_dup_lines <= 2)
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * n_capitals <= 50 * word_chars
           AND 100 * n_letter_words >= 80 * n_words
           AND word_chars BETWEEN 3 * n_words AND 12 * n_words AS kept
FROM measured
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
), uses AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), terms AS (
    SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), counts AS (
    SELECT lang, source, term, lang_n, count(doc) AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN terms USING (lang)
    LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), weights AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 2)::HUGEINT // sum(n + 2) OVER own AS p,
           1 + 1000000000 * (lang_n + 2)::HUGEINT // sum(lang_n + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
    UNION ALL
    SELECT DISTINCT lang, source, '', 0, 1, 1 FROM docs
), items AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM weights a JOIN weights b USING (lang, term) WHERE a.source <> b.source GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM weights WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""

DOCUMENT_SHARDS_SQL = """
WITH RECURSIVE ranked AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size, count(*) OVER () AS n,
           [2 * rank() OVER (ORDER BY lang NULLS FIRST) + count(*) OVER (PARTITION BY lang),
            2 * rank() OVER (ORDER BY source NULLS FIRST) + count(*) OVER (PARTITION BY source),
            2 * rank() OVER (ORDER BY n_chars NULLS FIRST) + count(*) OVER (PARTITION BY n_chars)
           ] AS ranks
    FROM documents
), walk(doc_id, size, cell, bit, entry, turn, curve_index) AS (
    SELECT doc_id, size, [(r - 2) * 128 // n FOR r IN ranks], 7, 0::BIGINT, 0, 0::BIGINT FROM ranked
    UNION ALL
    SELECT doc_id, size, cell, bit - 1,
           xor(entry, ([0, 0, 0, 3, 3, 6, 6, 5][visit] * 9 >> 3 - turn) & 7),
           (turn + [1, 2, 2, 0, 0, 2, 2, 1][visit]) % 3, 8 * curve_index + visit - 1
    FROM (
        SELECT *, list_sum([((x >> bit) & 1) << i - 1 FOR x, i IN cell])::BIGINT AS corner,
               list_position([0, 1, 3, 2, 6, 7, 5, 4],
                             (xor(corner, entry) * 9 >> turn) & 7) AS visit
        FROM walk WHERE bit >= 0
    )
), remainders AS (
    SELECT [list_reduce(range(8), lambda r, _: xor(r >> 1, (r & 1) * 3988292384), byte)
            FOR byte IN range(256)] AS remainder
), checksums AS (
    SELECT doc_id, xor(4294967295, list_reduce(
        [('0x' || byte)::BIGINT FOR byte IN regexp_extract_all(hex(coalesce(text, '')), '..')],
        lambda crc, byte: xor(crc >> 8, remainder[1 + (xor(crc, byte) & 255)]), 4294967295
    )) AS text_crc32
    FROM documents, remainders
), placed AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY curve_index, text_crc32, doc_id) - size) * 4
               // sum(size) OVER ())::INT AS shard
    FROM walk JOIN checksums USING (doc_id) WHERE bit < 0
)
SELECT doc_id, size, text_crc32, 'bytes' AS law, shard,
       row_number() OVER (PARTITION BY shard ORDER BY curve_index, text_crc32, doc_id) - 1 AS slot,
       NULL::INT AS grown_shard, curve_index
FROM placed
"""

INFILLING_EXAMPLES_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines,
           len(lines) AS n,
           [('0x' || substr(sha256('7:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h,
           list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts
    FROM documents
), parts AS (
    SELECT doc_id, body, n,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form,
           coalesce(array_to_string(lines[1:cuts[1]], ''), '') AS head,
           coalesce(array_to_string(lines[cuts[1] + 1:cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(lines[cuts[2] + 1:n], ''), '') AS tail
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM parts
"""
