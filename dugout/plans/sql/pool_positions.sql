-- pool_positions: DuckDB statement of the result, over the input tables registered as views.
WITH bat_g AS (SELECT playerID, coalesce(sum(G), 0) AS Gb FROM batting GROUP BY playerID),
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
clean AS (
    SELECT playerID, CASE WHEN regexp_replace(POS, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('LF', 'CF', 'RF') THEN 'OF' ELSE regexp_replace(POS, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS POS, G, InnOuts
    FROM fielding
),
pos_totals AS (
    SELECT playerID, POS, coalesce(sum(G), 0) AS G_pos, coalesce(sum(InnOuts), 0) AS Inn FROM clean GROUP BY ALL
),
pp AS (SELECT playerID, list_sort(list_distinct(list(POS))) AS positionsPlayed FROM pos_totals WHERE G_pos >= 10 GROUP BY playerID),
prim AS (SELECT playerID, POS AS primaryPos FROM pos_totals QUALIFY row_number() OVER (PARTITION BY playerID ORDER BY G_pos DESC, Inn DESC, POS) = 1)
SELECT p.playerID, p.role,
       CASE p.role WHEN 'starter' THEN 'SP' WHEN 'reliever' THEN 'RP' ELSE prim.primaryPos END AS primaryPos,
       CASE p.role WHEN 'starter' THEN ['SP'] WHEN 'reliever' THEN ['RP'] ELSE coalesce(pp.positionsPlayed, []::VARCHAR[]) END AS positionsPlayed
FROM pool p LEFT JOIN prim USING (playerID) LEFT JOIN pp USING (playerID)
