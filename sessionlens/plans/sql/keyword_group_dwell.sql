-- Dwell statistics over three groups of related objects.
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
grp AS (SELECT * FROM (VALUES ('ledger','ledger'),('ledger','ledger.page.match'),('curator','curator'),
   ('curator','directory.closeup.curator'),('curator','curator_specs'),('reader','reader'),('reader','reader.film2.match')) t(group_name, member)),
names AS (SELECT DISTINCT group_name FROM grp),
g AS (SELECT DISTINCT session_id, level_group FROM p),
m AS (SELECT p.session_id, p.level_group, grp.group_name, p.elapsed_time_diff AS d FROM p JOIN grp ON p.fqid = grp.member)
SELECT g.session_id, g.level_group, names.group_name, count(m.d) AS n, sum(m.d)::BIGINT AS sum, avg(m.d) AS mean,
       max(m.d) AS max, min(m.d) AS min, stddev_samp(m.d) AS std
FROM g CROSS JOIN names
LEFT JOIN m ON m.session_id = g.session_id AND m.level_group = g.level_group AND m.group_name = names.group_name
GROUP BY ALL
