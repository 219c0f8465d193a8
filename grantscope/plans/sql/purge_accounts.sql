-- uses: disable_orphans, purge_candidates
SELECT * FROM disable_orphans ANTI JOIN purge_candidates USING (broker, user_id)
