-- Label keys split into session id and target.
SELECT TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([0-9]+)$', 1) AS BIGINT) AS session_id,
       TRY_CAST(regexp_extract(session_id, '^([0-9]+)_q([0-9]+)$', 2) AS INT) AS target,
       correct AS label
FROM answer_labels
