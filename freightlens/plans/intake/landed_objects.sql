-- Each landed line with the JSON object it holds, if it holds one.
SELECT
    *,
    regexp_full_match(line_text, '[ \t]*') AS is_blank,
    CASE WHEN json_type(try_cast(line_text AS JSON)) = 'OBJECT' THEN try_cast(line_text AS JSON) END AS object
FROM landing_lines
