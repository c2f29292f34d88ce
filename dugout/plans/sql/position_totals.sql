-- position_totals: DuckDB statement of the result, over the input tables registered as views.
WITH clean AS (
    SELECT playerID, CASE WHEN regexp_replace(POS, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') IN ('LF', 'CF', 'RF') THEN 'OF' ELSE regexp_replace(POS, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS POS, G, InnOuts
    FROM fielding
),
pos_totals AS (
    SELECT playerID, POS, coalesce(sum(G), 0) AS G_pos, coalesce(sum(InnOuts), 0) AS Inn FROM clean GROUP BY ALL
)
SELECT playerID, POS, G_pos::BIGINT AS G_pos, Inn::BIGINT AS Inn FROM pos_totals
