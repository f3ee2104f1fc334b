-- Rows breaking each basic expectation of the event log.
WITH s AS (SELECT *, elapsed_time - lag(elapsed_time) OVER (PARTITION BY session_id, level_group ORDER BY index, elapsed_time, event_name ASC NULLS FIRST, name ASC NULLS FIRST, level ASC NULLS FIRST, page ASC NULLS FIRST, room_coor_x ASC NULLS FIRST, room_coor_y ASC NULLS FIRST, screen_coor_x ASC NULLS FIRST, screen_coor_y ASC NULLS FIRST, hover_duration ASC NULLS FIRST, text ASC NULLS FIRST, fqid ASC NULLS FIRST, room_fqid ASC NULLS FIRST, text_fqid ASC NULLS FIRST) AS step FROM game_events),
rep AS (SELECT coalesce(sum(c - 1), 0)::BIGINT AS n FROM (SELECT count(*) AS c FROM game_events GROUP BY session_id, index, elapsed_time, event_name, name, level, page, room_coor_x, room_coor_y, screen_coor_x, screen_coor_y, hover_duration, text, fqid, room_fqid, text_fqid, fullscreen, hq, music, level_group))
SELECT 'repeated_row' AS check_name, n AS n_rows FROM rep
UNION ALL SELECT 'level_out_of_range', count(*) FILTER (WHERE level IS NULL OR level < 0 OR level > 22) FROM s
UNION ALL SELECT 'stage_mismatch', count(*) FILTER (WHERE level_group IS DISTINCT FROM
   CASE WHEN level BETWEEN 0 AND 4 THEN '0-4' WHEN level BETWEEN 5 AND 12 THEN '5-12' WHEN level BETWEEN 13 AND 22 THEN '13-22' END) FROM s
UNION ALL SELECT 'clock_reversal', count(*) FILTER (WHERE step < 0) FROM s
UNION ALL SELECT 'negative_time', count(*) FILTER (WHERE elapsed_time < 0) FROM s
UNION ALL SELECT 'coordinate_half_null', count(*) FILTER (WHERE (room_coor_x IS NULL) <> (room_coor_y IS NULL)) FROM s
UNION ALL SELECT 'hover_outside_hover', count(*) FILTER (WHERE hover_duration IS NOT NULL AND event_name NOT IN ('map_hover', 'object_hover')) FROM s
UNION ALL SELECT 'fqid_sentinel', count(*) FILTER (WHERE fqid = '0') FROM s
