-- The eligible lines as they read back from CSV, where empty text has become null.
-- uses: eligible_lines
SELECT if(COLUMNS(* EXCLUDE (loaded_at))::VARCHAR = '', NULL, COLUMNS(* EXCLUDE (loaded_at)))
FROM eligible_lines
