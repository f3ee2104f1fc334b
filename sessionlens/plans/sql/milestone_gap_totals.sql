-- Sum of story-beat gaps per session and stage, null when any term is null.
WITH g AS (SELECT DISTINCT session_id, level_group FROM game_events),
gaps AS (
SELECT g.session_id, g.level_group, mp.position,
  (SELECT min(e.elapsed_time) FROM game_events e WHERE e.session_id = g.session_id AND e.level_group = g.level_group AND e.text_fqid = mp.to_marker)
  - (SELECT max(e.elapsed_time) FROM game_events e WHERE e.session_id = g.session_id AND e.level_group = g.level_group AND e.text_fqid = mp.from_marker) AS duration,
  (SELECT min(e.index) FROM game_events e WHERE e.session_id = g.session_id AND e.level_group = g.level_group AND e.text_fqid = mp.to_marker)
  - (SELECT max(e.index) FROM game_events e WHERE e.session_id = g.session_id AND e.level_group = g.level_group AND e.text_fqid = mp.from_marker) AS index_gap
FROM g JOIN milestone_pairs mp ON mp.stage = g.level_group)
SELECT session_id, level_group,
       CASE WHEN count(*) = count(duration) THEN sum(duration) END::BIGINT AS duration_total,
       CASE WHEN count(*) = count(index_gap) THEN sum(index_gap) END::BIGINT AS index_gap_total
FROM gaps GROUP BY ALL
