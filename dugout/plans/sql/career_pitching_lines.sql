-- career_pitching_lines: DuckDB statement of the result, over the input tables registered as views.
WITH pit_sums AS (
    SELECT playerID, coalesce(sum(W), 0)::BIGINT AS W, coalesce(sum(L), 0)::BIGINT AS L, coalesce(sum(SV), 0)::BIGINT AS SV, coalesce(sum(IPouts), 0)::BIGINT AS IPouts, coalesce(sum(ER), 0)::BIGINT AS ER, coalesce(sum(G), 0)::BIGINT AS G_pit, coalesce(sum(GS), 0)::BIGINT AS GS_pit, coalesce(sum(H), 0)::BIGINT AS H_pit, coalesce(sum(BB), 0)::BIGINT AS BB_pit, coalesce(sum(SO), 0)::BIGINT AS SO_pit
    FROM pitching GROUP BY playerID
),
pit_ip AS (SELECT *, (round_even((IPouts)::DOUBLE / nullif(3, 0) * 10, 0) / 10 + 0.0) AS IP FROM pit_sums),
pit_lines AS (
    SELECT playerID, W, L, SV, IPouts, ER, G_pit, GS_pit, H_pit, BB_pit, SO_pit, IP,
           (round_even((9 * ER)::DOUBLE / nullif(IP, 0) * 100, 0) / 100 + 0.0) AS ERA, G_pit - GS_pit AS GR
    FROM pit_ip
)
SELECT * FROM pit_lines
