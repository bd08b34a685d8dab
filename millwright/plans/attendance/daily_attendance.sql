WITH d AS (
  SELECT a.person_id, CAST(a.time AS DATE) AS day,
         min(CASE WHEN a.type = 'ARRIVE' THEN a.time END) AS first_arrival,
         max(CASE WHEN a.type = 'LEAVE' THEN a.time END) AS last_leave
  FROM attendance_records a
  WHERE a.person_id IN (SELECT id FROM people)
  GROUP BY 1, 2
)
SELECT d.person_id, d.day, p.lastname || ' ' || p.firstname AS employee,
       regexp_replace(coalesce(json_extract_string(cc.name, '$."2"'), json_extract_string(cc.name, '$."1"'),
                               json_extract_string(cc.name, '$."cs"'), cc.name), '^[0-9]+\s+', '') AS workplace,
       d.first_arrival, d.last_leave
FROM d
JOIN people p ON p.id = d.person_id
LEFT JOIN cost_centers cc ON cc.id = p.cost_center_id
