-- Time and index gap between consecutive story beats per session and stage.
WITH g AS (SELECT DISTINCT session_id, level_group FROM game_events)
SELECT g.session_id, g.level_group, mp.position,
  (SELECT min(e.elapsed_time) FROM game_events e WHERE e.session_id = g.session_id AND e.level_group = g.level_group AND e.text_fqid = mp.to_marker)
  - (SELECT max(e.elapsed_time) FROM game_events e WHERE e.session_id = g.session_id AND e.level_group = g.level_group AND e.text_fqid = mp.from_marker) AS duration,
  (SELECT min(e.index) FROM game_events e WHERE e.session_id = g.session_id AND e.level_group = g.level_group AND e.text_fqid = mp.to_marker)
  - (SELECT max(e.index) FROM game_events e WHERE e.session_id = g.session_id AND e.level_group = g.level_group AND e.text_fqid = mp.from_marker) AS index_gap
FROM g JOIN milestone_pairs mp ON mp.stage = g.level_group
