-- Complete ratings without copies, each with its UTC day.
-- needs: drop_incomplete
SELECT DISTINCT *, make_timestamp(epoch_us(submitted_at))::DATE AS utc_day FROM drop_incomplete
