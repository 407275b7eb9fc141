-- Every raw line decoded by its file's encoding, before and after the trailing-comma repair.
WITH marked AS (
    SELECT *,
           bool_or(try(decode(content)) IS NULL) OVER delivery AS latin1,
           line_no = min(line_no) OVER delivery AND hex(content) LIKE 'EFBBBF%' AS has_mark
    FROM raw_lines
    WINDOW delivery AS (PARTITION BY object_key, delivered_at)
), cut AS (
    SELECT *, regexp_replace(substr(hex(content), if(has_mark, 7, 1)), '0D$', '') AS digits
    FROM marked
), decoded AS (
    SELECT *,
           CASE WHEN latin1 THEN coalesce(array_to_string(
                    [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(digits, '..')], ''), '')
                ELSE try(decode(unhex(digits))) END AS original
    FROM cut
)
SELECT object_key, delivered_at, line_no, content, latin1, has_mark, original,
       without_comma(original) AS text
FROM decoded
