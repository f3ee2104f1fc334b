-- Rows at or before each stage's first closing checkpoint.
WITH c AS (
  SELECT session_id, level_group, arg_min(elapsed_time, (index, elapsed_time)) AS cut
  FROM game_events
  WHERE (level_group = '0-4' AND fqid = 'act1_end_c') OR (level_group = '5-12' AND fqid = 'act2_end_c')
     OR (level_group = '13-22' AND fqid = 'act3_end_c')
  GROUP BY ALL
)
SELECT e.session_id, e.index, e.elapsed_time, e.level_group, e.event_name, e.fqid
FROM game_events e LEFT JOIN c USING (session_id, level_group)
WHERE c.cut IS NULL OR e.elapsed_time <= c.cut
