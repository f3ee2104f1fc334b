-- Dwell statistics per event name and click name, absent categories included.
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
), cats AS (SELECT * FROM (VALUES ('event_name','checkpoint'),('event_name','cutscene_click'),('event_name','map_click'),('event_name','map_hover'),('event_name','navigate_click'),('event_name','notebook_click'),('event_name','notification_click'),('event_name','object_click'),('event_name','object_hover'),('event_name','observation_click'),('event_name','person_click'),('name','basic'),('name','undefined'),('name','close'),('name','open'),('name','prev'),('name','next')) t(column_name, value)),
g AS (SELECT DISTINCT session_id, level_group FROM p),
m AS (SELECT session_id, level_group, 'event_name' AS column_name, event_name AS value, elapsed_time_diff AS d FROM p
      UNION ALL SELECT session_id, level_group, 'name', name, elapsed_time_diff FROM p)
SELECT g.session_id, g.level_group, cats.column_name, cats.value, count(m.d) AS n, avg(m.d) AS mean,
       max(m.d) AS max, min(m.d) AS min, quantile_cont(m.d, 0.5) AS median, stddev_samp(m.d) AS std
FROM g CROSS JOIN cats
LEFT JOIN m ON m.session_id = g.session_id AND m.level_group = g.level_group
           AND m.column_name = cats.column_name AND m.value = cats.value
GROUP BY ALL
