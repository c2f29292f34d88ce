WITH b AS (
  SELECT playerID, lgID, yearID, coalesce(AB, 0) AS AB, coalesce(H, 0) AS H,
         coalesce(H, 0) + coalesce(doubles, 0) + 2 * coalesce(triples, 0) + 3 * coalesce(HR, 0) AS TB
  FROM batting WHERE yearID IS NOT NULL
), p AS (
  SELECT playerID, lgID, yearID, coalesce(IPouts, 0) AS IPouts, coalesce(ER, 0) AS ER FROM pitching WHERE yearID IS NOT NULL
), lb AS (SELECT lgID, yearID, sum(AB) AS AB, sum(H) AS H, sum(TB) AS TB FROM b GROUP BY ALL),
lp AS (SELECT lgID, yearID, sum(IPouts) AS IPouts, sum(ER) AS ER FROM p GROUP BY ALL),
bat AS (
  SELECT playerID, 100 * sum(b.H) / nullif(sum(CASE WHEN lb.AB > 0 THEN b.AB * lb.H / lb.AB ELSE 0 END), 0) AS BA_index,
         100 * sum(b.TB) / nullif(sum(CASE WHEN lb.AB > 0 THEN b.AB * lb.TB / lb.AB ELSE 0 END), 0) AS SLG_index
  FROM b JOIN lb ON b.yearID = lb.yearID AND b.lgID IS NOT DISTINCT FROM lb.lgID GROUP BY playerID
), pit AS (
  SELECT playerID, 100 * sum(CASE WHEN lp.IPouts > 0 THEN p.IPouts * lp.ER / lp.IPouts ELSE 0 END) / nullif(sum(p.ER), 0) AS ERA_index
  FROM p JOIN lp ON p.yearID = lp.yearID AND p.lgID IS NOT DISTINCT FROM lp.lgID GROUP BY playerID
)
SELECT playerID, BA_index, SLG_index, ERA_index FROM bat FULL JOIN pit USING (playerID)
