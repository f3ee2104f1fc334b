-- One row per labelled session with one column per target.
WITH l AS (
  SELECT TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([0-9]+)$', 1) AS BIGINT) AS sid,
         TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([0-9]+)$', 2) AS INT) AS target, correct
  FROM answer_labels)
SELECT sid AS session_id,
  max(correct) FILTER (WHERE target = 1) AS correct_1, max(correct) FILTER (WHERE target = 2) AS correct_2,
  max(correct) FILTER (WHERE target = 3) AS correct_3, max(correct) FILTER (WHERE target = 4) AS correct_4,
  max(correct) FILTER (WHERE target = 5) AS correct_5, max(correct) FILTER (WHERE target = 6) AS correct_6,
  max(correct) FILTER (WHERE target = 7) AS correct_7, max(correct) FILTER (WHERE target = 8) AS correct_8,
  max(correct) FILTER (WHERE target = 9) AS correct_9, max(correct) FILTER (WHERE target = 10) AS correct_10,
  max(correct) FILTER (WHERE target = 11) AS correct_11, max(correct) FILTER (WHERE target = 12) AS correct_12,
  max(correct) FILTER (WHERE target = 13) AS correct_13, max(correct) FILTER (WHERE target = 14) AS correct_14,
  max(correct) FILTER (WHERE target = 15) AS correct_15, max(correct) FILTER (WHERE target = 16) AS correct_16,
  max(correct) FILTER (WHERE target = 17) AS correct_17, max(correct) FILTER (WHERE target = 18) AS correct_18
FROM l WHERE sid IS NOT NULL AND target IS NOT NULL GROUP BY sid
