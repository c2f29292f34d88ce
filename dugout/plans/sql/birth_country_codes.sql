-- birth_country_codes: DuckDB statement of the result, over the input tables registered as views.
SELECT c.birthCountry,
       CASE WHEN c.birthCountry IS NULL OR c.birthCountry = '' THEN NULL
            WHEN cc.country IS NOT NULL THEN cc.code ELSE upper(substr(c.birthCountry, 1, 3)) END AS code
FROM (SELECT DISTINCT birthCountry FROM people) c LEFT JOIN country_codes cc ON cc.country = c.birthCountry
