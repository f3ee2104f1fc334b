-- Year, month, day and hour from the first eight digits of each session id.
SELECT DISTINCT session_id,
  TRY_CAST(nullif(substr(abs(session_id)::VARCHAR, 1, 2), '') AS INT) AS year,
  TRY_CAST(nullif(substr(abs(session_id)::VARCHAR, 3, 2), '') AS INT) AS month,
  TRY_CAST(nullif(substr(abs(session_id)::VARCHAR, 5, 2), '') AS INT) AS day,
  TRY_CAST(nullif(substr(abs(session_id)::VARCHAR, 7, 2), '') AS INT) AS hour
FROM game_events
