-- Clicks on key objects outside every box of the object, per session and stage.
WITH keys AS (SELECT DISTINCT box_key FROM click_boxes WHERE kind = 'object'),
g AS (SELECT DISTINCT session_id, level_group FROM game_events),
m AS (
  SELECT e.session_id, e.level_group, e.fqid AS box_key FROM game_events e
  WHERE e.fqid IN (SELECT box_key FROM keys) AND e.event_name <> 'navigate_click'
    AND NOT (e.room_coor_x IS NULL AND e.room_coor_y IS NULL)
    AND NOT EXISTS (SELECT 1 FROM click_boxes b WHERE b.kind = 'object' AND b.box_key = e.fqid
                    AND e.room_coor_x > b.x0 AND e.room_coor_x < b.x1 AND e.room_coor_y > b.y0 AND e.room_coor_y < b.y1)
)
SELECT g.session_id, g.level_group, keys.box_key, count(m.box_key) AS n_misses
FROM g CROSS JOIN keys
LEFT JOIN m ON m.session_id = g.session_id AND m.level_group = g.level_group AND m.box_key = keys.box_key
GROUP BY ALL
