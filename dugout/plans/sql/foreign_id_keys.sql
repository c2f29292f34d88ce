-- foreign_id_keys: DuckDB statement of the result, over the input tables registered as views.
WITH war_rows AS (
    SELECT 'bat' AS source, * FROM war_bat UNION ALL SELECT 'pit' AS source, * FROM war_pit
),
totals AS (
    SELECT source, player_ID, coalesce(sum(WAR::DECIMAL(30,12)), 0)::DOUBLE AS total,
           arg_min(name_common, line_no) FILTER (WHERE name_common IS NOT NULL) AS name
    FROM war_rows GROUP BY source, player_ID
),
known AS (
    SELECT source, player_ID, arg_min(mlb_ID, line_no) AS mlb, min(line_no) AS line
    FROM war_rows WHERE mlb_ID IS NOT NULL GROUP BY source, player_ID
),
firsts AS (
    SELECT source, player_ID, name_common AS first_name, mlb_ID AS first_mlb, line_no AS first_line
    FROM war_rows QUALIFY row_number() OVER (PARTITION BY source, player_ID ORDER BY line_no) = 1
),
exact_id AS (
    SELECT player_ID, coalesce(max(mlb) FILTER (WHERE source = 'bat'), max(mlb) FILTER (WHERE source = 'pit')) AS mlb
    FROM known GROUP BY player_ID
),
name_cands AS (
    SELECT 0 AS src, first_line AS line, first_mlb AS mlb, first_name AS name, player_ID FROM firsts WHERE source = 'bat'
    UNION ALL
    SELECT 1, first_line, first_mlb, first_name, player_ID FROM firsts f
    WHERE source = 'pit' AND NOT EXISTS (SELECT 1 FROM firsts b WHERE b.source = 'bat' AND b.player_ID = f.player_ID)
),
trunc_cands AS (
    SELECT 0 AS src, line, mlb, player_ID FROM known WHERE source = 'bat'
    UNION ALL
    SELECT 1, line, mlb, player_ID FROM known k
    WHERE source = 'pit' AND NOT EXISTS (SELECT 1 FROM known b WHERE b.source = 'bat' AND b.player_ID = k.player_ID)
),
ids AS (SELECT player_ID, coalesce(max(name) FILTER (WHERE source = 'bat'), NULL) AS bname,
               bool_or(source = 'bat') AS has_bat, max(name) FILTER (WHERE source = 'pit') AS pname
        FROM totals GROUP BY player_ID)
SELECT player_ID, regexp_replace(lower(player_ID), '[^a-z0-9]', '', 'g') AS stripped, (left(regexp_replace(regexp_replace(lower(player_ID), '[^a-z0-9]', '', 'g'), '[0-9]', '', 'g'), 6) || right(regexp_replace(regexp_replace(lower(player_ID), '[^a-z0-9]', '', 'g'), '[a-z]', '', 'g'), 2)) AS truncated,
       coalesce(regexp_replace(lower(CASE WHEN has_bat THEN bname ELSE pname END), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS name_key
FROM ids
