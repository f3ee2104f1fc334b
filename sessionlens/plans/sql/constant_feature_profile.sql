-- Numeric-summary features that take one value (null counted as a value) in a stage.
WITH p AS (
  SELECT *, least(greatest(coalesce(elapsed_time - lag(elapsed_time) OVER w, 0), 0), 1000000000) AS elapsed_time_diff
  FROM game_events WINDOW w AS (PARTITION BY session_id, level_group ORDER BY index, elapsed_time, event_name ASC NULLS FIRST, name ASC NULLS FIRST, level ASC NULLS FIRST, page ASC NULLS FIRST, room_coor_x ASC NULLS FIRST, room_coor_y ASC NULLS FIRST, screen_coor_x ASC NULLS FIRST, screen_coor_y ASC NULLS FIRST, hover_duration ASC NULLS FIRST, text ASC NULLS FIRST, fqid ASC NULLS FIRST, room_fqid ASC NULLS FIRST, text_fqid ASC NULLS FIRST)
), l AS (
  SELECT session_id, level_group, c.column_name, c.ci, c.v FROM p,
  LATERAL (SELECT * FROM (VALUES ('elapsed_time', 0, elapsed_time::DOUBLE), ('page', 1, page::DOUBLE),
     ('room_coor_x', 2, room_coor_x), ('room_coor_y', 3, room_coor_y), ('screen_coor_x', 4, screen_coor_x),
     ('screen_coor_y', 5, screen_coor_y), ('hover_duration', 6, hover_duration),
     ('elapsed_time_diff', 7, elapsed_time_diff::DOUBLE)) t(column_name, ci, v)) c
), s AS (
  SELECT session_id, level_group, column_name, ci, avg(v) AS mean, min(v) AS min, max(v) AS max FROM l GROUP BY ALL
), f AS (
  SELECT level_group, column_name || '_mean' AS feature, ci * 3 AS rk, mean AS value FROM s
  UNION ALL SELECT level_group, column_name || '_min', ci * 3 + 1, min FROM s
  UNION ALL SELECT level_group, column_name || '_max', ci * 3 + 2, max FROM s
), prof AS (
  SELECT level_group, feature, min(rk) AS rk, (count(*) - count(value)) / count(*) AS null_share,
         count(DISTINCT value) + CASE WHEN count(*) > count(value) THEN 1 ELSE 0 END AS n_values
  FROM f GROUP BY ALL
)
SELECT level_group, feature, n_values, n_values = 1 AS constant FROM prof
