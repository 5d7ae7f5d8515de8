-- Pairs of carrier names that share at least 60% of their runs of three characters.
WITH written AS (
  SELECT insurance_name AS name FROM pre_billing UNION ALL SELECT content['vx_carrier_name'] FROM pre_billing
  UNION ALL SELECT insurance_name FROM billing UNION ALL SELECT insurance_name FROM carriers
), names AS (
  SELECT DISTINCT trim(regexp_replace(upper(name), '\s+', ' ', 'g')) AS name FROM written
), parts AS (
  SELECT name, list_distinct([substr(name, i, 3) FOR i IN range(1, greatest(1, length(name) - 2) + 1)]) AS parts FROM names WHERE name <> ''
), pairs AS (
  SELECT a.name AS name_a, b.name AS name_b, len(list_intersect(a.parts, b.parts)) AS shared, len(list_distinct(list_concat(a.parts, b.parts))) AS either
  FROM parts a JOIN parts b ON a.name < b.name
), bills AS (
  SELECT trim(regexp_replace(upper(insurance_name), '\s+', ' ', 'g')) AS name, count(*) AS n FROM billing GROUP BY 1
), known AS (
  SELECT DISTINCT trim(regexp_replace(upper(insurance_name), '\s+', ' ', 'g')) AS name FROM carriers
)
SELECT name_a, name_b, shared / either AS similarity,
       coalesce((SELECT n FROM bills WHERE name = name_a), 0) AS bills_a, coalesce((SELECT n FROM bills WHERE name = name_b), 0) AS bills_b,
       name_a IN (FROM known) AS known_a, name_b IN (FROM known) AS known_b
FROM pairs WHERE 10 * shared >= 6 * either
