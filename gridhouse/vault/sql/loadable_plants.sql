-- Distinct plant rows whose state is known.
SELECT DISTINCT p.*, s.state_code FROM plant p JOIN grid_state s USING (state_id)
