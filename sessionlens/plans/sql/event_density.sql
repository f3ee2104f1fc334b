-- Absolute events per elapsed millisecond for every event.
SELECT session_id, index, elapsed_time, CASE WHEN elapsed_time <> 0 THEN abs(index / elapsed_time) END AS density
FROM game_events
