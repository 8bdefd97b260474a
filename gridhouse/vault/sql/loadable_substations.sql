-- Distinct substation rows whose state is known.
SELECT DISTINCT b.*, s.state_code FROM substation b JOIN grid_state s USING (state_id)
