-- Backward clock steps per session and stage.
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
)
SELECT session_id, level_group, count(*) FILTER (WHERE time_step < 0) AS n_reversals FROM p GROUP BY ALL
