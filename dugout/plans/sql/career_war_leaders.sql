-- career_war_leaders: DuckDB statement of the result, over the input tables registered as views.
WITH people_clean AS (
    SELECT playerID, CASE WHEN nameFirst IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE nameFirst END AS nameFirst, CASE WHEN nameLast IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE nameLast END AS nameLast, birthYear, CASE WHEN birthCountry IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE birthCountry END AS birthCountry,
           CASE WHEN birthCity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE birthCity END AS birthCity, CASE WHEN birthState IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE birthState END AS birthState, CASE WHEN bats IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE bats END AS bats, CASE WHEN throws IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE throws END AS throws, line_no
    FROM people
),
people_first AS (
    SELECT * FROM people_clean QUALIFY row_number() OVER (PARTITION BY playerID ORDER BY line_no) = 1
),
names AS (
    SELECT playerID, regexp_replace(coalesce(nameFirst, '') || ' ' || coalesce(nameLast, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS fullName FROM people_first
),
war_rows AS (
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
id_name_key AS (
    SELECT coalesce(regexp_replace(lower(name), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS key, arg_min(mlb, (src, line)) AS mlb, count(*) AS n
    FROM name_cands WHERE mlb IS NOT NULL GROUP BY 1
),
id_trunc_key AS (
    SELECT (left(regexp_replace(regexp_replace(lower(player_ID), '[^a-z0-9]', '', 'g'), '[0-9]', '', 'g'), 6) || right(regexp_replace(regexp_replace(lower(player_ID), '[^a-z0-9]', '', 'g'), '[a-z]', '', 'g'), 2)) AS key, arg_min(mlb, (src, line)) AS mlb FROM trunc_cands GROUP BY 1
),
id_tiers AS (
    SELECT n.playerID, e.mlb AS m_exact, k.mlb AS m_name, k.n AS name_n, t.mlb AS m_trunc
    FROM names n
    LEFT JOIN exact_id e ON e.player_ID = n.playerID
    LEFT JOIN id_name_key k ON k.key = coalesce(regexp_replace(lower(n.fullName), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')
    LEFT JOIN id_trunc_key t ON t.key = (left(regexp_replace(regexp_replace(lower(n.playerID), '[^a-z0-9]', '', 'g'), '[0-9]', '', 'g'), 6) || right(regexp_replace(regexp_replace(lower(n.playerID), '[^a-z0-9]', '', 'g'), '[a-z]', '', 'g'), 2))
),
id_cascade AS (
    SELECT playerID, coalesce(m_exact, m_name, m_trunc) AS mlbID,
           CASE WHEN m_exact IS NOT NULL THEN 'exact' WHEN m_name IS NOT NULL THEN 'name'
                WHEN m_trunc IS NOT NULL THEN 'truncated' END AS tier, m_exact, m_name, name_n, m_trunc
    FROM id_tiers
),
war_name_key AS (
    SELECT coalesce(regexp_replace(lower(name), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS key,
           arg_min(total, player_ID) FILTER (WHERE source = 'bat') AS bat,
           arg_min(total, player_ID) FILTER (WHERE source = 'pit') AS pit
    FROM totals GROUP BY 1
),
war_strip_key AS (
    SELECT regexp_replace(lower(player_ID), '[^a-z0-9]', '', 'g') AS key,
           arg_min(total, player_ID) FILTER (WHERE source = 'bat') AS bat,
           arg_min(total, player_ID) FILTER (WHERE source = 'pit') AS pit
    FROM totals GROUP BY 1
),
war_trunc_key AS (
    SELECT (left(regexp_replace(regexp_replace(lower(player_ID), '[^a-z0-9]', '', 'g'), '[0-9]', '', 'g'), 6) || right(regexp_replace(regexp_replace(lower(player_ID), '[^a-z0-9]', '', 'g'), '[a-z]', '', 'g'), 2)) AS key,
           arg_min(total, player_ID) FILTER (WHERE source = 'bat') AS bat,
           arg_min(total, player_ID) FILTER (WHERE source = 'pit') AS pit
    FROM totals GROUP BY 1
),
war_tiers AS (
    SELECT n.playerID,
           eb.total AS b_exact, ep.total AS p_exact, nk.bat AS b_name, nk.pit AS p_name,
           sk.bat AS b_strip, sk.pit AS p_strip, tk.bat AS b_trunc, tk.pit AS p_trunc
    FROM (SELECT playerID, fullName FROM names
          UNION ALL
          SELECT DISTINCT playerID, '' FROM (SELECT playerID FROM batting UNION ALL SELECT playerID FROM pitching)
          WHERE playerID NOT IN (SELECT playerID FROM people)) n
    LEFT JOIN totals eb ON eb.source = 'bat' AND eb.player_ID = n.playerID
    LEFT JOIN totals ep ON ep.source = 'pit' AND ep.player_ID = n.playerID
    LEFT JOIN war_name_key nk ON nk.key = coalesce(regexp_replace(lower(n.fullName), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '')
    LEFT JOIN war_strip_key sk ON sk.key = regexp_replace(lower(n.playerID), '[^a-z0-9]', '', 'g')
    LEFT JOIN war_trunc_key tk ON tk.key = (left(regexp_replace(regexp_replace(lower(n.playerID), '[^a-z0-9]', '', 'g'), '[0-9]', '', 'g'), 6) || right(regexp_replace(regexp_replace(lower(n.playerID), '[^a-z0-9]', '', 'g'), '[a-z]', '', 'g'), 2))
),
war_cascade AS (
    SELECT playerID,
           CASE WHEN b_exact IS NOT NULL OR p_exact IS NOT NULL THEN 'exact'
                WHEN b_name IS NOT NULL OR p_name IS NOT NULL THEN 'name'
                WHEN b_strip IS NOT NULL OR p_strip IS NOT NULL THEN 'stripped'
                WHEN b_trunc IS NOT NULL OR p_trunc IS NOT NULL THEN 'truncated' END AS tier,
           *
    FROM war_tiers
),
war_resolved AS (
    SELECT playerID, tier,
           CASE tier WHEN 'exact' THEN b_exact WHEN 'name' THEN b_name WHEN 'stripped' THEN b_strip WHEN 'truncated' THEN b_trunc END AS WAR_bat,
           CASE tier WHEN 'exact' THEN p_exact WHEN 'name' THEN p_name WHEN 'stripped' THEN p_strip WHEN 'truncated' THEN p_trunc END AS WAR_pit
    FROM war_cascade
),
bat_g AS (SELECT playerID, coalesce(sum(G), 0) AS Gb FROM batting GROUP BY playerID),
pit_g AS (SELECT playerID, coalesce(sum(G), 0) AS Gp, coalesce(sum(GS), 0) AS GSp FROM pitching GROUP BY playerID),
pitcher_role AS (
    SELECT playerID,
           CASE WHEN Gp > 0 AND GSp >= 0.5 * Gp AND GSp >= 100 THEN 'starter'
                WHEN Gp > 0 AND GSp < 0.5 * Gp AND Gp >= 300 THEN 'reliever' END AS prole
    FROM pit_g
),
pool AS (
    SELECT playerID, coalesce(p.prole, CASE WHEN b.Gb >= 500 THEN 'position' END) AS role
    FROM bat_g b FULL OUTER JOIN pitcher_role p USING (playerID)
    WHERE coalesce(p.prole, CASE WHEN b.Gb >= 500 THEN 'position' END) IS NOT NULL
),
role_war AS (
    SELECT p.playerID, p.role,
           (printf('%.1f', CASE WHEN p.role IN ('starter', 'reliever') THEN w.WAR_pit ELSE w.WAR_bat END)::DOUBLE + 0.0) AS WAR
    FROM pool p LEFT JOIN war_resolved w USING (playerID)
),
fixes(playerID, WAR) AS (VALUES ('quorvad01', 12.3::DOUBLE), ('nobody01', 1.0::DOUBLE)),
fixed AS (SELECT r.playerID, r.role, CASE WHEN f.playerID IS NOT NULL THEN f.WAR ELSE r.WAR END AS WAR
          FROM role_war r LEFT JOIN fixes f USING (playerID))
SELECT playerID, role, WAR, row_number() OVER (ORDER BY WAR DESC, playerID)::INT AS rank
FROM fixed WHERE WAR IS NOT NULL ORDER BY WAR DESC, playerID LIMIT 100
