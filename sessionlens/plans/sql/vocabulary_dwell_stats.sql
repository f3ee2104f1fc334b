-- Dwell statistics for every listed text, object and room value of each stage.
WITH p AS (
  SELECT * EXCLUDE (fqid, text_fqid),
         coalesce(fqid, 'fqid_None') AS fqid,
         coalesce(text_fqid, 'text_fqid_None') AS text_fqid,
         elapsed_time - lag(elapsed_time) OVER w AS time_step,
         least(greatest(coalesce(elapsed_time - lag(elapsed_time) OVER w, 0), 0), 1000000000) AS elapsed_time_diff,
         abs(screen_coor_x - lag(screen_coor_x) OVER w) AS location_x_diff,
         abs(screen_coor_y - lag(screen_coor_y) OVER w) AS location_y_diff
  FROM game_events
  WINDOW w AS (PARTITION BY session_id, level_group ORDER BY index, elapsed_time, event_name ASC NULLS FIRST, name ASC NULLS FIRST, level ASC NULLS FIRST, page ASC NULLS FIRST, room_coor_x ASC NULLS FIRST, room_coor_y ASC NULLS FIRST, screen_coor_x ASC NULLS FIRST, screen_coor_y ASC NULLS FIRST, hover_duration ASC NULLS FIRST, text ASC NULLS FIRST, fqid ASC NULLS FIRST, room_fqid ASC NULLS FIRST, text_fqid ASC NULLS FIRST)
),
g AS (SELECT DISTINCT session_id, level_group FROM p),
m AS (SELECT session_id, level_group, 'text' AS column_name, text AS v, elapsed_time_diff AS d, level FROM p
      UNION ALL SELECT session_id, level_group, 'fqid', fqid, elapsed_time_diff, level FROM p
      UNION ALL SELECT session_id, level_group, 'room_fqid', room_fqid, elapsed_time_diff, level FROM p)
SELECT g.session_id, g.level_group, sv.column_name, sv.position, count(m.d) AS n, sum(m.d)::BIGINT AS sum,
       avg(m.d) AS mean, min(m.d) AS min, max(m.level) AS max_level
FROM g JOIN stage_vocab sv ON sv.stage = g.level_group
LEFT JOIN m ON m.session_id = g.session_id AND m.level_group = g.level_group AND m.column_name = sv.column_name
           AND m.v IS NOT DISTINCT FROM sv.value
GROUP BY ALL
