WITH finished AS (
  SELECT DISTINCT session_id, level_group FROM game_events
  WHERE (level_group = '0-4' AND fqid = 'act1_end_c') OR (level_group = '5-12' AND fqid = 'act2_end_c')
     OR (level_group = '13-22' AND fqid = 'act3_end_c')
),
totals AS (SELECT level_group, count(*) AS total FROM finished GROUP BY level_group),
times AS (
  SELECT session_id, level_group, text_fqid, min(elapsed_time) AS t
  FROM game_events SEMI JOIN finished USING (session_id, level_group)
  WHERE text_fqid IS NOT NULL GROUP BY session_id, level_group, text_fqid
),
markers AS (
  SELECT level_group, text_fqid, median(t) AS middle FROM times JOIN totals USING (level_group)
  GROUP BY level_group, text_fqid, total HAVING count(*) / total >= 0.9
),
ranked AS (
  SELECT level_group, text_fqid, row_number() OVER (PARTITION BY level_group ORDER BY middle, text_fqid) - 1 AS position FROM markers
),
pairs AS (
  SELECT a.level_group, a.position, a.text_fqid AS from_marker, b.text_fqid AS to_marker
  FROM ranked a JOIN ranked b ON a.level_group = b.level_group AND b.position = a.position + 1
),
both_met AS (
  SELECT p.level_group, p.position, x.t < y.t AS rising
  FROM pairs p JOIN times x ON x.level_group = p.level_group AND x.text_fqid = p.from_marker
  JOIN times y ON y.level_group = p.level_group AND y.text_fqid = p.to_marker AND y.session_id = x.session_id
)
SELECT p.level_group AS stage, p.position, from_marker, to_marker, count(rising) AS n_sessions, avg(rising::INT) AS in_order
FROM pairs p LEFT JOIN both_met m ON m.level_group = p.level_group AND m.position = p.position
GROUP BY p.level_group, p.position, from_marker, to_marker
