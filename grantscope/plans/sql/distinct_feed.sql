-- uses: campaign_scope
SELECT DISTINCT * EXCLUDE (user_attributes, loaded_at) FROM campaign_scope
