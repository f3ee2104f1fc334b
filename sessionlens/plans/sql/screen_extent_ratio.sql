-- Largest screen y over largest screen x per session and stage.
SELECT session_id, level_group,
       CASE WHEN max(screen_coor_x) <> 0 THEN max(screen_coor_y) / max(screen_coor_x) END AS ratio
FROM game_events GROUP BY ALL
