-- Screen movement statistics per axis and event name, absent ones included.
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
evn AS (SELECT unnest(['checkpoint','cutscene_click','map_click','map_hover','navigate_click','notebook_click','notification_click','object_click','object_hover','observation_click','person_click']) AS event_name),
ax AS (SELECT unnest(['x', 'y']) AS axis),
g AS (SELECT DISTINCT session_id, level_group FROM p),
m AS (SELECT session_id, level_group, 'x' AS axis, event_name, location_x_diff AS v FROM p
      UNION ALL SELECT session_id, level_group, 'y', event_name, location_y_diff FROM p)
SELECT g.session_id, g.level_group, ax.axis, evn.event_name, count(m.v) AS n, sum(m.v) AS sum, avg(m.v) AS mean,
       stddev_samp(m.v) AS std, max(m.v) AS max, min(m.v) AS min
FROM g CROSS JOIN ax CROSS JOIN evn
LEFT JOIN m ON m.session_id = g.session_id AND m.level_group = g.level_group AND m.axis = ax.axis AND m.event_name = evn.event_name
GROUP BY ALL
