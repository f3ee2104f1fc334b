-- Sessions and stages paired with the labels of the targets each stage serves.
WITH l AS (
  SELECT TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([0-9]+)$', 1) AS BIGINT) AS sid,
         TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([0-9]+)$', 2) AS INT) AS target, correct
  FROM answer_labels),
g AS (SELECT DISTINCT session_id, level_group FROM game_events),
t AS (SELECT '0-4' AS level_group, unnest(range(1, 4))::INT AS target UNION ALL
      SELECT '5-12', unnest(range(4, 14))::INT UNION ALL SELECT '13-22', unnest(range(14, 19))::INT)
SELECT g.session_id, g.level_group, t.target, l.correct AS label
FROM g JOIN t USING (level_group) LEFT JOIN l ON l.sid = g.session_id AND l.target = t.target
