-- Time between the end of one stage and the start of the next per session.
SELECT session_id,
  min(elapsed_time) FILTER (WHERE level_group = '5-12') - max(elapsed_time) FILTER (WHERE level_group = '0-4') AS gap_1,
  min(elapsed_time) FILTER (WHERE level_group = '13-22') - max(elapsed_time) FILTER (WHERE level_group = '5-12') AS gap_2
FROM game_events GROUP BY session_id
