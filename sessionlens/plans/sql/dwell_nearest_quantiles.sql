-- Observed dwell at zero-based rank floor((n-1)p + 0.5) per event name.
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
), evn AS (SELECT unnest(['checkpoint','cutscene_click','map_click','map_hover','navigate_click','notebook_click','notification_click','object_click','object_hover','observation_click','person_click']) AS event_name),
ps AS (SELECT unnest([0.1, 0.3, 0.7, 0.9]) AS p),
g AS (SELECT DISTINCT session_id, level_group FROM p),
r AS (SELECT session_id, level_group, event_name, elapsed_time_diff AS d,
             row_number() OVER (PARTITION BY session_id, level_group, event_name ORDER BY elapsed_time_diff) - 1 AS rk,
             count(*) OVER (PARTITION BY session_id, level_group, event_name) AS n
      FROM p)
SELECT g.session_id, g.level_group, evn.event_name, ps.p, r.d AS value
FROM g CROSS JOIN evn CROSS JOIN ps
LEFT JOIN r ON r.session_id = g.session_id AND r.level_group = g.level_group AND r.event_name = evn.event_name
           AND r.rk = floor((r.n - 1) * ps.p + 0.5)
