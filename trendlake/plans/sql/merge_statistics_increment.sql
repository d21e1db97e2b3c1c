-- uses: current_rows
-- Merging the later landings into the earlier current rows equals the current rows of everything.
SELECT * FROM current_rows
