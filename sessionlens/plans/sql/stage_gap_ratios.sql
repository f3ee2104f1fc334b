-- Stage transition gaps over the clock at the end of the following stage.
WITH b AS (
SELECT session_id,
  min(elapsed_time) FILTER (WHERE level_group = '5-12') - max(elapsed_time) FILTER (WHERE level_group = '0-4') AS gap_1,
  min(elapsed_time) FILTER (WHERE level_group = '13-22') - max(elapsed_time) FILTER (WHERE level_group = '5-12') AS gap_2,
  max(elapsed_time) FILTER (WHERE level_group = '5-12') AS m2, max(elapsed_time) FILTER (WHERE level_group = '13-22') AS m3
FROM game_events GROUP BY session_id)
SELECT session_id, CASE WHEN m2 <> 0 THEN gap_1 / m2 END AS ratio_1, CASE WHEN m3 <> 0 THEN gap_2 / m3 END AS ratio_2 FROM b
