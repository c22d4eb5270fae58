"""What three of the queries return, in DuckDB SQL and without regard for scale. The tests compare the two."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
     windows AS (
         SELECT item_id::TEXT AS item_id, least(len(words), 10) AS width,
                unnest([words[n:n + 9] FOR n IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
         FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark) WHERE len(words) > 0),
     places AS (
         SELECT doc_id, unnest(starts) AS start, unnest([words[n:n + width - 1] FOR n IN starts]) AS run
         FROM (SELECT *, generate_series(1, len(words) - width + 1) AS starts
               FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM docs))),
     hits AS (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM places JOIN windows USING (run))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY 1, 2"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
     shingles AS (
         SELECT DISTINCT doc_id,
                unnest([words[n:n + 4] FOR n IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
         FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents) WHERE len(words) > 0),
     sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
     links AS (
         SELECT one, other
         FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
               FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2)
         JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
         WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
     reached AS (
         SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = component_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2"""

FILL_IN_MIDDLE = r"""
WITH drawn AS (
         SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines,
                [('0x' || sha256('7:' || doc_id)[n:n + 7])::BIGINT FOR n IN [1, 9, 17, 25]] AS draws
         FROM documents),
     cut AS (
         SELECT *, len(lines) AS n, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
                CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                     WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
         FROM drawn),
     parts AS (
         SELECT *, coalesce(array_to_string(lines[1:cuts[1]], ''), '') AS prefix,
                coalesce(array_to_string(lines[cuts[1] + 1:cuts[2]], ''), '') AS middle,
                coalesce(array_to_string(lines[cuts[2] + 1:], ''), '') AS suffix
         FROM cut)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts"""
