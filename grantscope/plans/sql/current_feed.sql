SELECT * FROM stored_feed
QUALIFY 1 = row_number() OVER (
    PARTITION BY application, broker, project, state_name, username
    ORDER BY loaded_at DESC, user_attributes DESC NULLS LAST, contact_email DESC NULLS LAST,
        entitlement_attributes DESC NULLS LAST, app_instance DESC NULLS LAST
)
