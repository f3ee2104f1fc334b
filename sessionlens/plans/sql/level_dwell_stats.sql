-- Event count and dwell statistics per level of the stage, absent levels included.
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
lv AS (SELECT '0-4' AS level_group, unnest(range(0, 5))::INT AS level UNION ALL
       SELECT '5-12', unnest(range(5, 13))::INT UNION ALL SELECT '13-22', unnest(range(13, 23))::INT),
g AS (SELECT DISTINCT session_id, level_group FROM p)
SELECT g.session_id, g.level_group, lv.level, count(p.elapsed_time_diff) AS n, sum(p.elapsed_time_diff)::BIGINT AS dwell_sum,
       max(p.elapsed_time_diff) AS dwell_max, min(p.elapsed_time_diff) AS dwell_min, avg(p.elapsed_time_diff) AS dwell_mean
FROM g JOIN lv USING (level_group)
LEFT JOIN p ON p.session_id = g.session_id AND p.level_group = g.level_group AND p.level = lv.level
GROUP BY ALL
