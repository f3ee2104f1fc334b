-- Whole-value repair of mis-encoded text.
SELECT e.session_id, e.index, coalesce(r.new_value, e.text) AS text, r.old_value IS NOT NULL AS repaired
FROM game_events e LEFT JOIN text_repairs r ON e.text = r.old_value
