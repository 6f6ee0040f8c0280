SELECT * FROM reply_labels JOIN reply_outcomes USING (call_id) WHERE sentiment <> 'Unknown' AND outcome = 'aligned'
